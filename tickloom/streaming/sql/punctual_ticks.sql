SELECT * FROM $keyed_ticks WHERE processed_at <= event_time + INTERVAL 72 HOURS
