-- The four indicators of every fact row, one to a row, beside the six-hour direction.
SELECT date_key, target_direction_next_6h AS label,
       unnest(['z_score_24h', 'rsi_24h', 'pct_change_since_last', 'volume_pct_change']) AS feature,
       unnest([z_score_24h, rsi_24h, pct_change_since_last, volume_pct_change]) AS value
FROM $intraday_fact
