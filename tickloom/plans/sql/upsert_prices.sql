WITH stored AS (FROM $stage_prices),
updates AS (WITH ticks AS (FROM new_ticks) FROM $stage_prices)
SELECT *, 'kept' AS action FROM stored ANTI JOIN updates USING (price_sk)
UNION ALL SELECT *, 'replaced' FROM updates SEMI JOIN stored USING (price_sk)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN stored USING (price_sk)
