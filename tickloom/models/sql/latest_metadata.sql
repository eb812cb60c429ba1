SELECT asset_id, symbol, name, explorer, processed_at AS updated_at
FROM $keyed_ticks
QUALIFY 1 = row_number() OVER (
    PARTITION BY asset_id
    ORDER BY event_time DESC, processed_at DESC, name DESC NULLS LAST, explorer DESC NULLS LAST,
             symbol DESC NULLS LAST)
