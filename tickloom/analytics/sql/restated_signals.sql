SELECT price_sk, a.asset_id, a.event_time, b.signal AS old_signal, a.signal AS new_signal,
       b.price_usd AS old_price_usd, a.price_usd AS new_price_usd
FROM $tick_signals b
JOIN (WITH ticks AS (FROM $all_ticks) FROM $tick_signals) a USING (price_sk)
WHERE a.signal <> b.signal
