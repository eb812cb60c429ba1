WITH cells AS (
    SELECT [asset.rank, asset.supply, asset.maxSupply, asset.priceUsd, asset.marketCapUsd,
            asset.volumeUsd24Hr, asset.changePercent24Hr, asset.vwap24Hr] AS texts,
           [rank, supply, max_supply, price_usd, market_cap_usd, volume_usd_24h,
            change_percent_24h, vwap_24h] AS numbers
    FROM (SELECT *, data[position] AS asset
          FROM $flatten_envelopes JOIN raw_envelopes USING (snapshot_id))
), tallies AS (
    SELECT field_name, texts[place] AS text,
           CASE WHEN texts[place] IS NULL THEN 'missing'
                WHEN trim(texts[place], ' ') = '' THEN 'blank'
                WHEN numbers[place] IS NULL THEN 'failed' ELSE 'parsed' END AS outcome,
           count(texts) AS n
    FROM unnest(['rank', 'supply', 'maxSupply', 'priceUsd', 'marketCapUsd', 'volumeUsd24Hr',
                 'changePercent24Hr', 'vwap24Hr']) WITH ORDINALITY fields (field_name, place)
    LEFT JOIN cells ON true
    GROUP BY ALL
)
SELECT field_name,
       sum(if(outcome = 'missing', n, 0))::BIGINT AS missing_count,
       sum(if(outcome = 'blank', n, 0))::BIGINT AS blank_count,
       sum(if(outcome = 'parsed', n, 0))::BIGINT AS parsed_count,
       sum(if(outcome = 'failed', n, 0))::BIGINT AS failed_count,
       first(text ORDER BY n DESC, text) FILTER (outcome = 'failed') AS top_failed_text
FROM tallies
GROUP BY ALL
