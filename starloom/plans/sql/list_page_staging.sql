SELECT * FROM staged_entries
