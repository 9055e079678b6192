-- The fact of every day with a capture, computed from the start, and what differs from the day before it.
WITH days AS (
  SELECT CAST(fetched_at AS DATE) AS day FROM animelist_json UNION SELECT CAST(fetched_at AS DATE) FROM user_json
),
page_of_day AS (
  SELECT day, path, arg_max(body, fetched_at) AS body
  FROM days JOIN animelist_json ON CAST(fetched_at AS DATE) <= day GROUP BY day, path
),
page_entries AS (
  SELECT day, regexp_extract(path, '([^/]*)_[0-9]+\.json$', 1) AS username,
         unnest(from_json(json_extract(body, '$.anime'),
           '[{"mal_id":"BIGINT","watching_status":"INTEGER","score":"INTEGER","watched_episodes":"INTEGER",
              "is_rewatching":"BOOLEAN","watch_start_date":"VARCHAR","watch_end_date":"VARCHAR",
              "days":"BIGINT","priority":"VARCHAR"}]')) AS e
  FROM page_of_day
  WHERE regexp_matches(path, '_0*[1-9][0-9]*\.json$') AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.anime') = 'ARRAY'
),
entries AS (
  SELECT DISTINCT day, username, e.mal_id AS animeID, e.watching_status, e.score, e.watched_episodes, e.is_rewatching,
         TRY_CAST(substr(e.watch_start_date, 1, 10) AS DATE) AS watch_start_date,
         TRY_CAST(substr(e.watch_end_date, 1, 10) AS DATE) AS watch_end_date, e.days, e.priority
  FROM page_entries
  WHERE e.mal_id IS NOT NULL AND e.watching_status IS NOT NULL AND e.is_rewatching IS NOT NULL
    AND (e.priority IS NULL OR length(e.priority) <= 20)
),
profile_of_day AS (
  SELECT day, path, arg_max(body, fetched_at) AS body
  FROM days JOIN user_json ON CAST(fetched_at AS DATE) <= day GROUP BY day, path
),
favorites AS (
  SELECT DISTINCT day, username, f.mal_id AS animeID FROM (
    SELECT day, json_extract_string(body, '$.username') AS username,
           unnest(from_json(json_extract(body, '$.favorites.anime'), '[{"mal_id":"BIGINT"}]')) AS f
    FROM profile_of_day
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND TRY_CAST(json_extract_string(body, '$.user_id') AS BIGINT) IS NOT NULL
      AND json_extract_string(body, '$.username') IS NOT NULL
  )
),
fact AS (
  SELECT e.*, f.username IS NOT NULL AS favorite
  FROM entries e LEFT JOIN favorites f ON e.day = f.day AND e.username = f.username AND e.animeID = f.animeID
),
following AS (
  SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM days
),
day_before AS (
  SELECT n.next_day AS day, fact.* EXCLUDE (day) FROM fact JOIN following n ON fact.day = n.day WHERE n.next_day IS NOT NULL
)
SELECT day, 'added' AS change, * EXCLUDE (day) FROM (SELECT * FROM fact EXCEPT SELECT * FROM day_before)
UNION ALL
SELECT day, 'removed' AS change, * EXCLUDE (day) FROM (SELECT * FROM day_before EXCEPT SELECT * FROM fact)
