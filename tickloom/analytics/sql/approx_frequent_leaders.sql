SELECT asset_id, count(*) AS estimated_wins, (sum(count(*)) OVER ())::BIGINT AS total_wins
FROM (
    SELECT DISTINCT snapshot_id, lower(asset_id) AS asset_id
    FROM $snapshot_performance_rank
    WHERE performance_rank = 1 AND isfinite(change_percent_24h) AND asset_id <> ''
)
GROUP BY asset_id
QUALIFY 1000 * estimated_wins >= total_wins
