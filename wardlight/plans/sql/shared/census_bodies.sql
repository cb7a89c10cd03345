-- Each response with its outcome and, if it is complete JSON, its body.
SELECT response_id, table_ids,
    CASE WHEN json_valid(body_text) THEN body_text::JSON END AS body,
    CASE
        WHEN json_type(body, '$.tables') = 'OBJECT' AND json_type(body, '$.data') = 'OBJECT'
            THEN 'ok'
        WHEN json_type(body, '$.error') <> 'NULL' THEN 'refused'
        ELSE 'unreadable'
    END AS outcome
FROM census_responses
