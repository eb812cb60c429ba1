WITH picks AS (
    SELECT asset_id, run_time AS valid_from, symbol, name, explorer, processed_at AS updated_at
    FROM $keyed_ticks
    JOIN (SELECT DISTINCT run_time::TIMESTAMP AS run_time FROM build_runs)
        ON processed_at <= run_time
    QUALIFY 1 = row_number() OVER (
        PARTITION BY asset_id, run_time
        ORDER BY event_time DESC, processed_at DESC, name DESC NULLS LAST,
                 explorer DESC NULLS LAST, symbol DESC NULLS LAST)
), versions AS (
    FROM picks
    QUALIFY [symbol, name, explorer] IS DISTINCT FROM
            lag([symbol, name, explorer]) OVER (PARTITION BY asset_id ORDER BY valid_from)
)
SELECT asset_id, valid_from,
       lead(valid_from) OVER (PARTITION BY asset_id ORDER BY valid_from) AS valid_to,
       symbol, name, explorer, updated_at, (valid_to IS NULL)::INT AS is_current
FROM versions
