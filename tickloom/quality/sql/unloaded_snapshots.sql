WITH archived AS (FROM $flatten_envelopes)
SELECT *,
       CASE WHEN raw_rows = 0 AND silver_rows = 0 THEN 'empty'
            WHEN silver_rows = 0 THEN 'missing'
            WHEN raw_rows = silver_rows AND raw_priced_rows = silver_priced_rows THEN 'loaded'
            ELSE 'differs' END AS status
FROM (
    SELECT snapshot_id,
           (SELECT count(*) FROM archived WHERE snapshot_id = e.snapshot_id) AS raw_rows,
           (SELECT count(*) FROM ticks WHERE snapshot_id = e.snapshot_id) AS silver_rows,
           (SELECT count(price_usd) FROM archived WHERE snapshot_id = e.snapshot_id)
               AS raw_priced_rows,
           (SELECT count(price_usd) FROM ticks WHERE snapshot_id = e.snapshot_id)
               AS silver_priced_rows
    FROM raw_envelopes e
)
