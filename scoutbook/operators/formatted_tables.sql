SELECT 'stored_events' AS table_name, id, CAST(id AS VARCHAR) AS id_text,
  strftime(timezone('UTC', start), '%-d %b %Y, %-I:%M %p') AS time_1_text,
  strftime(timezone('UTC', "end"), '%-d %b %Y, %-I:%M %p') AS time_2_text FROM stored_events
UNION ALL
SELECT 'stored_matches', id, CAST(id AS VARCHAR),
  strftime(timezone('UTC', started), '%-d %b %Y, %-I:%M %p'),
  strftime(timezone('UTC', updated_at), '%-d %b %Y, %-I:%M %p') FROM stored_matches
