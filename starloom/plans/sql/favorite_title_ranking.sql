WITH fans AS (SELECT DISTINCT username, animeID FROM staged_favorites WHERE animeID IS NOT NULL),
listed AS (SELECT DISTINCT username, animeID FROM staged_entries),
per_title AS (
  SELECT f.animeID, count(*) AS fans, count(l.username) AS on_list_fans
  FROM fans f LEFT JOIN listed l ON f.username = l.username AND f.animeID = l.animeID
  GROUP BY f.animeID
)
SELECT CAST(row_number() OVER (ORDER BY fans DESC, animeID) AS INTEGER) AS rank, animeID,
       CAST(fans AS BIGINT) AS fans, CAST(on_list_fans AS BIGINT) AS on_list_fans
FROM per_title
