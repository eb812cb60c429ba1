-- Leaves out processed_at, which is the time of the run.
WITH raw_envelopes AS (
    SELECT snapshot_id, epoch AS timestamp,
           [json_transform(element, '{
                "id": "VARCHAR", "symbol": "VARCHAR", "name": "VARCHAR", "rank": "VARCHAR",
                "supply": "VARCHAR", "maxSupply": "VARCHAR", "priceUsd": "VARCHAR",
                "marketCapUsd": "VARCHAR", "volumeUsd24Hr": "VARCHAR",
                "changePercent24Hr": "VARCHAR", "vwap24Hr": "VARCHAR", "explorer": "VARCHAR"}')
            FOR element IN elements] AS data
    FROM $landed_documents
)
SELECT * EXCLUDE (position) FROM $flatten_envelopes
