-- Latest capture of each profile path, kept when the body is a JSON object with
-- a user id and username; its favourite anime unnested.
valid_profiles AS (
  SELECT path, fetched_at, body FROM (
    SELECT path, max(fetched_at) AS fetched_at, arg_max(body, fetched_at) AS body FROM user_json GROUP BY path
  )
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT) IS NOT NULL
    AND json_extract_string(body, '$.username') IS NOT NULL
),
staged_favorites AS (
  SELECT username, f.mal_id AS animeID FROM (
    SELECT json_extract_string(body, '$.username') AS username,
           unnest(from_json(json_extract(body, '$.favorites.anime'), '[{"mal_id":"BIGINT"}]')) AS f
    FROM valid_profiles
  )
)
