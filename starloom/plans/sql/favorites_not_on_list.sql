SELECT f.username, f.animeID, CAST(count(*) AS BIGINT) AS copies
FROM staged_favorites f
WHERE f.animeID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM staged_entries e WHERE e.username = f.username AND e.animeID = f.animeID)
GROUP BY f.username, f.animeID
