WITH captures AS (
  SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour, path,
         regexp_extract(path, '[^/]*$', 0) AS name,
         regexp_replace(regexp_extract(path, '[^/]*$', 0), '\.json$', '') AS stem,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.anime') = 'ARRAY'
              THEN json_array_length(body, '$.anime') END AS entries
  FROM animelist_json
), pages AS (
  SELECT hour, path, max(entries) AS entries,
         any_value(regexp_extract(stem, '^(.*)_[^_]*$', 1)) AS username
  FROM captures
  WHERE name LIKE '%.json' AND contains(stem, '_') AND regexp_matches(stem, '_[0-9]+$')
    AND TRY_CAST(regexp_extract(stem, '_([0-9]+)$', 1) AS BIGINT) > 0
  GROUP BY hour, path
)
SELECT hour, CAST(count(*) AS BIGINT) AS pages, CAST(coalesce(sum(entries), 0) AS BIGINT) AS entries,
       CAST(count(DISTINCT username) AS BIGINT) AS owners
FROM pages GROUP BY hour
