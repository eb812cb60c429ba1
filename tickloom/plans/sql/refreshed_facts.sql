-- The table stored_facts after a refresh that takes its last 72 hours from the table full_facts.
WITH updates AS (
    FROM full_facts
    WHERE event_time > (SELECT coalesce(max(event_time) - INTERVAL 72 HOURS, '-infinity')
                        FROM stored_facts)
)
SELECT *, 'kept' AS action FROM stored_facts ANTI JOIN updates USING (fact_sk)
UNION ALL SELECT *, 'replaced' FROM updates SEMI JOIN stored_facts USING (fact_sk)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN stored_facts USING (fact_sk)
