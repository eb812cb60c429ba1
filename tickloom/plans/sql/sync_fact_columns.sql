SELECT price_sk AS fact_sk, event_time, price_usd,
       (dayofweek(event_time) + 1)::VARCHAR AS day_of_week,
       CASE WHEN action <> 'kept' THEN hour(event_time)::INT END AS hour_of_day
FROM $upsert_prices
