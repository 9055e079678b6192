WITH progress AS (
  SELECT username, animeID, max(watched_episodes) AS episode
  FROM staged_entries GROUP BY username, animeID HAVING max(watched_episodes) > 0
),
stops AS (
  SELECT animeID, episode, count(*) AS stopped FROM progress GROUP BY animeID, episode
)
SELECT s.animeID, s.episode, CAST(s.stopped AS BIGINT) AS stopped, count(*) AS reached,
       count(*) / (SELECT count(*) FROM progress a WHERE a.animeID = s.animeID) AS reached_share
FROM stops s JOIN progress p ON p.animeID = s.animeID AND p.episode >= s.episode
GROUP BY s.animeID, s.episode, s.stopped
