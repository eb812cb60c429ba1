WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY event_date) AS day_objects
    FROM (SELECT event_time::DATE AS event_date, unnest(elements) AS element FROM $landed_documents)
    WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT *, json_type(element, '/' || field_name) AS kind
    FROM (SELECT *, unnest(json_keys(element)) AS field_name FROM objects)
)
SELECT event_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, count(*) / max(day_objects) AS share,
       field_name IN ('id', 'symbol', 'name', 'rank', 'supply', 'maxSupply', 'priceUsd',
                      'marketCapUsd', 'volumeUsd24Hr', 'changePercent24Hr', 'vwap24Hr', 'explorer')
           AS is_declared
FROM fields
GROUP BY ALL
