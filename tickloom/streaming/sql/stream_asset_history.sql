WITH moments AS (
    FROM $keyed_ticks
    QUALIFY 1 = row_number() OVER (
        PARTITION BY asset_id, event_time
        ORDER BY processed_at DESC, name DESC NULLS LAST, explorer DESC NULLS LAST,
                 symbol DESC NULLS LAST)
), starts AS (
    FROM moments
    QUALIFY [symbol, name, explorer] IS DISTINCT FROM
            lag([symbol, name, explorer]) OVER (PARTITION BY asset_id ORDER BY event_time)
)
SELECT asset_id, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY asset_id ORDER BY event_time) AS valid_to,
       symbol, name, explorer
FROM starts
