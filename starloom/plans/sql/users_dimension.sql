SELECT TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(body, '$.username') AS username,
       CAST(TRY_CAST(json_extract_string(body, '$.last_online') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_online,
       json_extract_string(body, '$.gender') AS gender,
       TRY_CAST(substr(json_extract_string(body, '$.birthday'), 1, 10) AS DATE) AS birthday,
       json_extract_string(body, '$.location') AS location,
       TRY_CAST(substr(json_extract_string(body, '$.joined'), 1, 10) AS DATE) AS joined
FROM valid_profiles
