SELECT s.animeID,
       CAST(count(*) AS BIGINT) AS members,
       CAST(count(*) FILTER (WHERE best > 0) AS BIGINT) AS scored_by,
       avg(best) FILTER (WHERE best > 0) AS mean_score,
       CAST(count(*) FILTER (WHERE f.username IS NOT NULL) AS BIGINT) AS favorites
FROM (SELECT username, animeID, max(score) AS best FROM staged_entries GROUP BY username, animeID) s
LEFT JOIN (SELECT DISTINCT username, animeID FROM staged_favorites WHERE animeID IS NOT NULL) f
  ON s.username = f.username AND s.animeID = f.animeID
GROUP BY s.animeID
