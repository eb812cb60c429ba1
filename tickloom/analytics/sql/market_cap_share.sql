SELECT *, row_number() OVER w AS cap_position,
       market_cap_usd / 1e9 / sum(market_cap_usd / 1e9) OVER (PARTITION BY event_date) AS share,
       sum(market_cap_usd / 1e9) OVER w / sum(market_cap_usd / 1e9) OVER (PARTITION BY event_date)
           AS cumulative_share
FROM (
    SELECT event_time::DATE AS event_date, trim(lower(asset_id), ' ') AS asset_id,
           last(market_cap_usd ORDER BY event_time, market_cap_usd) AS market_cap_usd
    FROM $keyed_ticks
    WHERE market_cap_usd > 0 AND isfinite(market_cap_usd)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY event_date ORDER BY market_cap_usd DESC, asset_id)
