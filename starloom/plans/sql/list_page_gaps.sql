WITH files AS (
  SELECT username, page,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.anime') = 'ARRAY'
              THEN json_array_length(body, '$.anime') END AS entries
  FROM list_page_files
  WHERE name LIKE '%.json' AND username IS NOT NULL AND page IS NOT NULL
), pages AS (
  SELECT username, page, count(*) AS files, max(entries) AS entries FROM files GROUP BY username, page
), owners AS (
  SELECT username, count(*) AS pages, max(page) AS max_page,
         sum(CASE WHEN files > 1 THEN files ELSE 0 END) AS copies
  FROM pages GROUP BY username
)
SELECT o.username, CAST(o.pages AS BIGINT) AS pages, CAST(o.max_page AS BIGINT) AS max_page,
       CAST(o.max_page - o.pages AS BIGINT) AS missing_pages, CAST(o.copies AS BIGINT) AS copies,
       CAST(p.entries AS BIGINT) AS last_page_entries
FROM owners o JOIN pages p ON p.username = o.username AND p.page = o.max_page
