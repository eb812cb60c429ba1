-- The accepted documents, each with its time and the elements of its data array.
SELECT snapshot_id, epoch,
       make_timestamp(epoch * CASE WHEN epoch > 10000000000 THEN 1000 ELSE 1000000 END)
           AS event_time,
       CASE WHEN json_type(document, '/data') = 'ARRAY'
            THEN json_extract(document, '/data')::JSON[] ELSE [] END AS elements
FROM $checked_responses
WHERE status = 'landed'
