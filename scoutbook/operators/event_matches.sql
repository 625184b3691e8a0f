SELECT * FROM stored_matches WHERE event_id = 40000
