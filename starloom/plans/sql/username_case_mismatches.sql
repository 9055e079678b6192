WITH list_names AS (SELECT DISTINCT username FROM staged_entries),
profile_names AS (SELECT DISTINCT json_extract_string(body, '$.username') AS username FROM valid_profiles)
SELECT l.username AS list_username, p.username AS profile_username
FROM list_names l JOIN profile_names p ON lower(l.username) = lower(p.username) AND l.username <> p.username
WHERE NOT EXISTS (SELECT 1 FROM profile_names q WHERE q.username = l.username)
