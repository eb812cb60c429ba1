-- Rolling statistics for each span in the table spans, from exact sums of whole price units.
WITH sums AS (
    SELECT *, count(units) OVER w AS n, sum(units) OVER w AS total,
           sum(units * units) OVER w AS squares
    FROM (SELECT *, (price_usd::DECIMAL(38, 8) * 100000000)::HUGEINT AS units
          FROM $stage_prices, spans)
    WINDOW w AS (PARTITION BY span_hours, asset_id ORDER BY epoch_us(event_time)
                 RANGE BETWEEN span_hours * 3600000000 PRECEDING AND CURRENT ROW)
)
SELECT span_hours, price_sk, asset_id, event_time, price_usd, n AS price_count,
       total / n / 1e8 AS mean,
       CASE WHEN n = 1 THEN 0 ELSE sqrt((n * squares - total * total) / (n * (n - 1))) / 1e8 END
           AS deviation,
       CASE WHEN deviation > 0 THEN (n * units - total) / n / 1e8 / deviation ELSE 0 END AS z_score
FROM sums
