-- The table measured with a signal. Its column trend has the sign of price minus mean.
-- Twelve decimals drop the noise of a double, so that a value on a limit compares as equal.
SELECT * EXCLUDE (trend, rsi, z),
       CASE WHEN rsi IS NULL THEN 'NO_DATA'
            WHEN rsi >= 70 AND z >= 2 THEN 'TAKE_PROFIT'
            WHEN rsi <= 30 AND z <= -2 THEN 'STATISTICAL_FLOOR'
            WHEN rsi <= 35 AND trend > 0 THEN 'CONFIRMED_BUY'
            WHEN rsi >= 65 AND trend < 0 THEN 'SELL'
            WHEN rsi >= 70 THEN 'OVERBOUGHT'
            WHEN rsi <= 30 THEN 'OVERSOLD'
            ELSE 'NEUTRAL' END AS signal
FROM (SELECT *, round(rsi_24h, 12) AS rsi, round(z_score_24h, 12) AS z FROM measured)
