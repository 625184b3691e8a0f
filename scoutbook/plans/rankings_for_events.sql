SELECT id, rank, wins, losses, ties, wp, ap, sp, high_score, average_points, total_points, event_id, event_name, event_code, division_id, team_id, team_name, team_code FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
  FROM (SELECT page_id, position, landed_at, r.id AS id, r.rank AS rank, r.wins AS wins, r.losses AS losses,
       r.ties AS ties, r.wp AS wp, r.ap AS ap, r.sp AS sp, r.high_score AS high_score,
       CAST(r.average_points AS DOUBLE) AS average_points, r.total_points AS total_points,
       r.event.id AS event_id, r.event.name AS event_name, r.event.code AS event_code,
       r.division.id AS division_id, r.team.id AS team_id, r.team.name AS team_name, r.team.code AS team_code
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM ranking_pages))) WHERE id IS NOT NULL) WHERE rn = 1
  AND division_id = 1 AND event_id IN (SELECT id FROM (SELECT * FROM (SELECT id, sku, name, start, "end", level, ongoing, awards_finalized, season_id, program_id, region FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
  FROM (SELECT page_id, position, landed_at, r.id AS id, r.sku AS sku, r.name AS name,
       CASE WHEN regexp_full_match(r.start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.start AS TIMESTAMPTZ) END AS start, CASE WHEN regexp_full_match(r."end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r."end" AS TIMESTAMPTZ) END AS "end", r.level AS level, r.ongoing AS ongoing,
       r.awards_finalized AS awards_finalized, r.season.id AS season_id, r.program.id AS program_id,
       r.location.region AS region
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM event_pages))) WHERE id IS NOT NULL) WHERE rn = 1) WHERE region = 'Eastbrook Coast' AND start >= TIMESTAMPTZ '2025-09-01 00:00:00+00'))
