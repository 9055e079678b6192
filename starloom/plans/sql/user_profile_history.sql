WITH parsed AS (
  SELECT DISTINCT path, fetched_at, body, TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT) AS user_id
  FROM user_json
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.username') IS NOT NULL
),
captures AS (
  SELECT user_id, fetched_at,
         json_extract_string(body, '$.username') AS username,
         CAST(TRY_CAST(json_extract_string(body, '$.last_online') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_online,
         json_extract_string(body, '$.gender') AS gender,
         TRY_CAST(substr(json_extract_string(body, '$.birthday'), 1, 10) AS DATE) AS birthday,
         json_extract_string(body, '$.location') AS location,
         TRY_CAST(substr(json_extract_string(body, '$.joined'), 1, 10) AS DATE) AS joined,
         coalesce(list_sort(list_distinct(list_transform(
           from_json(json_extract(body, '$.favorites.anime'), '[{"mal_id":"BIGINT"}]'), lambda f: f.mal_id))), []) AS favorites
  FROM parsed WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, fetched_at ORDER BY path DESC) = 1
),
compared AS (
  SELECT *, row(username, last_online, gender, birthday, location, joined, favorites) AS version,
         lag(row(username, last_online, gender, birthday, location, joined, favorites)) OVER w AS before,
         row_number() OVER w AS place
  FROM captures WINDOW w AS (PARTITION BY user_id ORDER BY fetched_at)
)
SELECT user_id, username, last_online, gender, birthday, location, joined, favorites, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY user_id ORDER BY fetched_at) AS valid_to
FROM compared WHERE place = 1 OR version IS DISTINCT FROM before
