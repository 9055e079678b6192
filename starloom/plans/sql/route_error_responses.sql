SELECT request_id, kind, key, batch, page, http_status,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) END AS status,
       CASE WHEN ok THEN json_extract_string(body, '$.type') END AS type,
       CASE WHEN ok THEN json_extract_string(body, '$.message') END AS message,
       CASE WHEN ok THEN json_extract_string(body, '$.error') END AS error
FROM (SELECT *, json_valid(body) AND json_type(body) = 'OBJECT' AS ok FROM api_responses)
WHERE http_status <> 200
