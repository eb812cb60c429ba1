-- Each snapshot's response with its status and its epoch.
SELECT snapshot_id, document, epoch,
       CASE WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN epoch BETWEEN 0 AND 253402300799999 THEN 'landed'
            ELSE 'bad_timestamp' END AS status
FROM (
    SELECT DISTINCT snapshot_id, http_status,
           CASE WHEN json_valid(body) THEN body END AS document,
           CASE WHEN json_type(document, '/timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(document, '/timestamp') AS BIGINT) END AS epoch
    FROM feed_responses
)
