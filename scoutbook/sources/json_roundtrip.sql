SELECT * FROM stored_matches
