WITH run AS (SELECT TIMESTAMP '2026-01-12 01:00:00' AS run_time)
SELECT * FROM $history_after_run
