WITH listed AS (SELECT date_key AS group_key FROM $calendar_dimension),
grouped_facts AS (SELECT date_key AS group_key, * FROM $intraday_fact)
SELECT group_key AS date_key, * EXCLUDE (group_key) FROM $group_status
