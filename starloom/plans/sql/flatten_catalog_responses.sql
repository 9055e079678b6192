WITH ok AS (
  SELECT request_id, key, body FROM api_responses
  WHERE kind = 'anime' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), typed AS (
  SELECT request_id, key, json_transform(body, '{
    "request_cached": "BOOLEAN", "title": "VARCHAR", "title_english": "VARCHAR", "title_japanese": "VARCHAR",
    "title_synonyms": ["VARCHAR"], "image_url": "VARCHAR", "type": "VARCHAR", "source": "VARCHAR",
    "episodes": "INTEGER", "status": "VARCHAR", "airing": "BOOLEAN", "aired": {"from": "VARCHAR", "to": "VARCHAR"},
    "duration": "VARCHAR", "rating": "VARCHAR", "score": "DOUBLE", "scored_by": "BIGINT", "rank": "BIGINT",
    "popularity": "BIGINT", "members": "BIGINT", "favorites": "BIGINT", "background": "VARCHAR",
    "premiered": "VARCHAR", "broadcast": "VARCHAR",
    "producers": [{"mal_id": "INTEGER", "name": "VARCHAR"}], "licensors": [{"mal_id": "INTEGER", "name": "VARCHAR"}],
    "studios": [{"mal_id": "INTEGER", "name": "VARCHAR"}], "genres": [{"mal_id": "INTEGER", "name": "VARCHAR"}],
    "opening_themes": ["VARCHAR"], "ending_themes": ["VARCHAR"]}') AS b,
    CASE WHEN json_type(body, '$.related') = 'ARRAY' THEN MAP {}::MAP(VARCHAR, STRUCT(mal_id BIGINT, type VARCHAR)[])
         ELSE json_transform(json_extract(body, '$.related'), '"MAP(VARCHAR, STRUCT(mal_id BIGINT, type VARCHAR)[])"')
    END AS related
  FROM ok
)
SELECT request_id, TRY_CAST(key AS BIGINT) AS animeID, b.request_cached, b.title, b.title_english, b.title_japanese,
       b.title_synonyms, b.image_url, b.type, b.source, b.episodes, b.status, b.airing,
       b.aired."from" AS aired_from, b.aired."to" AS aired_to, b.duration, b.rating, b.score, b.scored_by, b.rank,
       b.popularity, b.members, b.favorites, b.background, b.premiered, b.broadcast, related,
       b.producers AS producer, b.licensors AS licensor, b.studios AS studio, b.genres AS genre,
       b.opening_themes AS opening_theme, b.ending_themes AS ending_theme
FROM typed
