SELECT CAST(date_trunc('month', watch_start_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT username) AS BIGINT) AS users,
       CAST(count(DISTINCT animeID) AS BIGINT) AS titles
FROM staged_entries WHERE watch_start_date IS NOT NULL
GROUP BY 1
