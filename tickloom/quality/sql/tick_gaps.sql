SELECT *, round((epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6)::BIGINT - 1 AS missed_polls,
       (SELECT count(DISTINCT event_time)
        FROM $flatten_envelopes a
        WHERE a.asset_id = g.asset_id AND event_time > gap_start AND event_time < gap_end)
           AS recoverable_ticks
FROM (
    SELECT asset_id, lag(event_time) OVER (PARTITION BY asset_id ORDER BY event_time) AS gap_start,
           event_time AS gap_end
    FROM $stage_prices
) g
WHERE gap_end > gap_start + INTERVAL 90 MINUTES
