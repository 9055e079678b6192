-- Latest capture of each list-page path with its owner, page number and whether
-- the body is a JSON object holding an anime list.
list_page_files AS (
  SELECT path, body, name, stem,
         CASE WHEN contains(stem, '_') THEN regexp_extract(stem, '^(.*)_[^_]*$', 1) END AS username,
         CASE WHEN regexp_matches(stem, '_[0-9]+$')
              AND TRY_CAST(regexp_extract(stem, '_([0-9]+)$', 1) AS BIGINT) > 0
              THEN TRY_CAST(regexp_extract(stem, '_([0-9]+)$', 1) AS BIGINT) END AS page
  FROM (
    SELECT path, body, name, regexp_replace(name, '\.json$', '') AS stem
    FROM (
      SELECT path, arg_max(body, fetched_at) AS body, regexp_extract(path, '[^/]*$', 0) AS name
      FROM animelist_json GROUP BY path
    )
  )
),
list_pages AS (
  SELECT * FROM list_page_files
  WHERE name LIKE '%.json' AND username IS NOT NULL AND page IS NOT NULL
    AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.anime') = 'ARRAY'
),
list_entries AS (
  SELECT username, e.mal_id AS animeID, e.watching_status, e.score, e.watched_episodes, e.is_rewatching,
         TRY_CAST(substr(e.watch_start_date, 1, 10) AS DATE) AS watch_start_date,
         TRY_CAST(substr(e.watch_end_date, 1, 10) AS DATE) AS watch_end_date,
         e.days, e.priority
  FROM (
    SELECT username, unnest(from_json(json_extract(body, '$.anime'),
      '[{"mal_id":"BIGINT","watching_status":"INTEGER","score":"INTEGER","watched_episodes":"INTEGER",
         "is_rewatching":"BOOLEAN","watch_start_date":"VARCHAR","watch_end_date":"VARCHAR",
         "days":"BIGINT","priority":"VARCHAR"}]')) AS e
    FROM list_pages
  )
),
staged_entries AS (
  SELECT * FROM list_entries
  WHERE animeID IS NOT NULL AND watching_status IS NOT NULL AND is_rewatching IS NOT NULL
    AND (priority IS NULL OR length(priority) <= 20)
)
