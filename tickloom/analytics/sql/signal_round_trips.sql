WITH priced AS (FROM $tick_signals WHERE price_usd > 0),
entries AS (
    FROM priced
    WHERE signal IN ('CONFIRMED_BUY', 'TAKE_PROFIT', 'SELL')
    QUALIFY signal = 'CONFIRMED_BUY'
        AND signal IS DISTINCT FROM lag(signal) OVER (PARTITION BY asset_id ORDER BY event_time)
), trips AS (
    SELECT e.asset_id, e.event_time AS entry_time, e.price_usd AS entry_price_usd,
           x.event_time AS exit_time, x.price_usd AS exit_price_usd, x.signal AS exit_signal,
           100 * (x.price_usd - e.price_usd)::DOUBLE / e.price_usd AS return_pct
    FROM entries e
    ASOF LEFT JOIN (FROM priced WHERE signal IN ('TAKE_PROFIT', 'SELL')) x
        ON e.asset_id = x.asset_id AND e.event_time < x.event_time
)
SELECT *, (SELECT min(price_usd)
           FROM priced p
           WHERE p.asset_id = t.asset_id
             AND event_time BETWEEN entry_time AND coalesce(exit_time, 'infinity')) AS low_price_usd
FROM trips t
