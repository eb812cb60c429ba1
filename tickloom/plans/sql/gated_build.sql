SELECT 1 AS attempt, * FROM $gated_attempt
UNION ALL
SELECT 2, *
FROM (
    WITH ticks AS (FROM ticks WHERE asset_id <> '' AND symbol <> '' AND price_usd IS NOT NULL)
    FROM $gated_attempt
)
