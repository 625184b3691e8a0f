SELECT id, name, start,
  strftime(timezone('UTC', start), '%m/%d/%Y') || ' ' || name AS label,
  row_number() OVER (ORDER BY start DESC NULLS LAST, id) AS position
FROM stored_events
