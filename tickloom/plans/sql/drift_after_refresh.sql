WITH stored AS (SELECT * EXCLUDE (asset_sk, action) FROM $refresh_intraday_fact),
rebuilt AS (SELECT * EXCLUDE (asset_sk) FROM $repair_intraday_fact)
SELECT date_key, count(*) FILTER (s IS NOT DISTINCT FROM r) AS sound_rows,
       count(*) FILTER (s.fact_sk = r.fact_sk AND s IS DISTINCT FROM r) AS outdated_rows,
       count(*) FILTER (s.fact_sk IS NULL) AS missing_rows,
       count(*) FILTER (r.fact_sk IS NULL) AS surplus_rows
FROM stored s FULL JOIN rebuilt r USING (date_key, fact_sk)
GROUP BY date_key
