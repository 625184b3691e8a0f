SELECT DISTINCT id FROM (
  SELECT id FROM stored_events WHERE (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) > 2 AND id IN (SELECT event_id FROM stored_matches)
  UNION ALL
  SELECT id FROM stored_events WHERE (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) < -2)
