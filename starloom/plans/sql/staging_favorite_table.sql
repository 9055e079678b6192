SELECT username, animeID FROM staged_favorites
