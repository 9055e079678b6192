WITH kept AS (
  SELECT arg_max(body, (fetched_at, path)) AS body
  FROM valid_profiles GROUP BY TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT)
), listed AS (
  SELECT username, count(DISTINCT animeID) AS titles FROM staged_entries GROUP BY username
)
SELECT TRY_CAST(json_extract_string(k.body, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(k.body, '$.username') AS username,
       TRY_CAST(json_extract_string(k.body, '$.anime_stats.total_entries') AS BIGINT) AS stated_entries,
       CAST(coalesce(l.titles, 0) AS BIGINT) AS listed_titles,
       CAST(coalesce(l.titles, 0) - TRY_CAST(json_extract_string(k.body, '$.anime_stats.total_entries') AS BIGINT) AS BIGINT) AS difference
FROM kept k LEFT JOIN listed l ON l.username = json_extract_string(k.body, '$.username')
