WITH seeds AS (
  SELECT seq, key, row_number() OVER (ORDER BY seq) - 1 AS position FROM request_keys WHERE kind = 'user'
)
SELECT seq, trim(key) AS key, CAST(floor(position / 100) + 1 AS INTEGER) AS batch,
       'https://api.invalid/user/' || trim(key) AS url
FROM seeds
WHERE key IS NOT NULL AND trim(key) <> '' AND floor(position / 100) + 1 <= 40
