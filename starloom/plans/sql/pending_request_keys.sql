WITH seeds AS (
  SELECT kind, trim(key) AS key, min(seq) AS seq FROM request_keys
  WHERE key IS NOT NULL AND trim(key) <> '' GROUP BY kind, trim(key)
), last AS (
  SELECT kind, key, arg_max(http_status, (fetched_at, request_id)) AS last_status,
         bool_or(http_status = 200) AS fetched
  FROM api_responses WHERE kind IN ('anime', 'user') GROUP BY kind, key
)
SELECT s.kind, s.key, s.seq, l.last_status
FROM seeds s LEFT JOIN last l ON s.kind = l.kind AND s.key = l.key
WHERE NOT coalesce(l.fetched, false) AND (l.last_status IS NULL OR l.last_status <> 404)
