WITH ticks AS (FROM $all_ticks)
SELECT * FROM $intraday_fact
