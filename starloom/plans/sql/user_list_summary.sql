WITH d AS (SELECT DISTINCT * FROM staged_entries),
per_status AS (
  SELECT username, watching_status, CAST(count(DISTINCT animeID) AS BIGINT) AS n
  FROM d WHERE watching_status IS NOT NULL GROUP BY username, watching_status
),
status_map AS (
  SELECT username, map(list(watching_status ORDER BY watching_status), list(n ORDER BY watching_status)) AS by_status
  FROM per_status GROUP BY username
)
SELECT d.username,
       CAST(count(DISTINCT animeID) AS BIGINT) AS titles,
       CAST(coalesce(sum(watched_episodes), 0) AS BIGINT) AS episodes_watched,
       CAST(count(DISTINCT animeID) FILTER (WHERE score > 0) AS BIGINT) AS scored_titles,
       avg(score) FILTER (WHERE score > 0) AS mean_score,
       coalesce(any_value(m.by_status), MAP {}::MAP(INTEGER, BIGINT)) AS by_status
FROM d LEFT JOIN status_map m ON d.username = m.username
GROUP BY d.username
