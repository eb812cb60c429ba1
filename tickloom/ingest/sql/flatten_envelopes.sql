WITH elements AS (
    SELECT snapshot_id, generate_subscripts(data, 1)::INT AS position, unnest(data) AS asset,
           CASE WHEN timestamp BETWEEN 0 AND 10000000000 THEN make_timestamp(timestamp * 1000000)
                WHEN timestamp BETWEEN 0 AND 253402300799999 THEN make_timestamp(timestamp * 1000)
           END AS event_time
    FROM raw_envelopes
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(
                     text, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN) *')
                 THEN TRY_CAST(text AS DOUBLE) END
            FOR text IN [asset.supply, asset.maxSupply, asset.priceUsd, asset.marketCapUsd,
                         asset.volumeUsd24Hr, asset.changePercent24Hr, asset.vwap24Hr]] AS numbers
    FROM elements
)
SELECT snapshot_id, position, asset.id AS asset_id, asset.symbol AS symbol, asset.name AS name,
       CASE WHEN regexp_full_match(asset.rank, ' *[+-]?\d+ *')
            THEN TRY_CAST(asset.rank AS INT) END AS rank,
       numbers[1] AS supply, numbers[2] AS max_supply, numbers[3] AS price_usd,
       numbers[4] AS market_cap_usd, numbers[5] AS volume_usd_24h,
       numbers[6] AS change_percent_24h, numbers[7] AS vwap_24h,
       asset.explorer AS explorer, event_time,
       rank() OVER (PARTITION BY snapshot_id ORDER BY numbers[6] DESC NULLS LAST)
           AS performance_rank
FROM parsed
