WITH RECURSIVE moves AS MATERIALIZED (
    SELECT *, row_number() OVER w AS n, (close_usd - lag(close_usd) OVER w)::DOUBLE AS move
    FROM $hourly_closes
    WINDOW w AS (PARTITION BY asset_id ORDER BY hour_start)
), smoothed AS (
    SELECT asset_id, 15::BIGINT AS n, sum(greatest(move, 0)) / 14 AS gains,
           sum(greatest(-move, 0)) / 14 AS losses
    FROM moves
    WHERE moves.n <= 15
    GROUP BY asset_id
    UNION ALL
    SELECT m.asset_id, m.n, (13 * gains + greatest(move, 0)) / 14,
           (13 * losses + greatest(-move, 0)) / 14
    FROM smoothed s JOIN moves m ON m.asset_id = s.asset_id AND m.n = s.n + 1
)
SELECT asset_id, hour_start, close_usd,
       if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi_14
FROM moves LEFT JOIN smoothed USING (asset_id, n)
