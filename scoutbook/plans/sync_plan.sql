WITH l AS (SELECT DISTINCT id FROM (SELECT * FROM (SELECT id, sku, name, start, "end", level, ongoing, awards_finalized, season_id, program_id, region FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
  FROM (SELECT page_id, position, landed_at, r.id AS id, r.sku AS sku, r.name AS name,
       CASE WHEN regexp_full_match(r.start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.start AS TIMESTAMPTZ) END AS start, CASE WHEN regexp_full_match(r."end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r."end" AS TIMESTAMPTZ) END AS "end", r.level AS level, r.ongoing AS ongoing,
       r.awards_finalized AS awards_finalized, r.season.id AS season_id, r.program.id AS program_id,
       r.location.region AS region
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM event_pages))) WHERE id IS NOT NULL) WHERE rn = 1) WHERE region = 'Eastbrook Coast' AND start >= TIMESTAMPTZ '2025-09-01 00:00:00+00'))
SELECT 'matches' AS table_name, id AS event_id FROM l WHERE id NOT IN (SELECT DISTINCT id FROM (
  SELECT id FROM stored_events WHERE (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) > 2 AND id IN (SELECT event_id FROM stored_matches)
  UNION ALL
  SELECT id FROM stored_events WHERE (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) < -2))
UNION ALL
SELECT 'rankings', id FROM l WHERE id NOT IN (SELECT DISTINCT id FROM (
  SELECT id FROM stored_events WHERE (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) > 2 AND id IN (SELECT event_id FROM stored_rankings)
  UNION ALL
  SELECT id FROM stored_events WHERE (CAST(timezone('UTC', TIMESTAMPTZ '2026-06-15 12:00:00+00') AS DATE) - CAST(timezone('UTC', "end") AS DATE)) < -2))
