SELECT username, animeID, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT score) AS BIGINT) AS scores
FROM (SELECT DISTINCT * FROM staged_entries)
GROUP BY username, animeID HAVING count(*) > 1
