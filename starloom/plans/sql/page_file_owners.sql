SELECT path, regexp_replace(name, '\.json$', '.csv') AS file_name, username, page,
       (name LIKE '%.json' AND username IS NOT NULL AND page IS NOT NULL) AS is_page
FROM list_page_files
