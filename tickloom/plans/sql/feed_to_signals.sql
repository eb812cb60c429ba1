WITH ticks AS (SELECT *, TIMESTAMP '2026-01-17 01:00:00' AS processed_at FROM $raw_to_silver)
SELECT * EXCLUDE (labelled_rows, avg_rsi) FROM $asset_overview
