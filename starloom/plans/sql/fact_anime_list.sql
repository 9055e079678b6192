SELECT e.*, (f.username IS NOT NULL) AS favorite
FROM (SELECT DISTINCT * FROM staged_entries) e
LEFT JOIN (SELECT DISTINCT username, animeID FROM staged_favorites WHERE animeID IS NOT NULL) f
  ON e.username = f.username AND e.animeID = f.animeID
