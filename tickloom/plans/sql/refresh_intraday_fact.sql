WITH stored_facts AS (FROM $intraday_fact),
full_facts AS (FROM $repair_intraday_fact)
SELECT * FROM $refreshed_facts
