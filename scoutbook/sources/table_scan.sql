SELECT * FROM stored_events
