SELECT id, "end", CAST((CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) AS INTEGER) AS days_since_end,
  CASE WHEN (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) > 2 THEN 'settled' WHEN (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) < -2 THEN 'upcoming' WHEN (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) IS NOT NULL THEN 'window' END AS status
FROM stored_events
