SELECT animeID, best AS score, CAST(count(*) AS BIGINT) AS users
FROM (SELECT username, animeID, max(score) AS best FROM staged_entries GROUP BY username, animeID)
WHERE best > 0
GROUP BY animeID, best
