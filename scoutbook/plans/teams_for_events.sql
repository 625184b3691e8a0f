WITH att AS (
  SELECT event_id, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team_id FROM stored_matches
  UNION ALL
  SELECT event_id, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) FROM (SELECT page_id, position, landed_at, r.id AS id, r.round AS round, r.instance AS instance,
       r.matchnum AS matchnum, CASE WHEN regexp_full_match(r.scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.scheduled AS TIMESTAMPTZ) END AS scheduled, CASE WHEN regexp_full_match(r.started, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.started AS TIMESTAMPTZ) END AS started,
       r.field AS field, r.scored AS scored, r.name AS name, CASE WHEN regexp_full_match(r.updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.updated_at AS TIMESTAMPTZ) END AS updated_at,
       r.event.id AS event_id, r.event.code AS event_code, r.division.id AS division_id,
       list_filter(r.alliances, lambda a: a.color = 'red')[1].score AS red_score,
       list_filter(r.alliances, lambda a: a.color = 'blue')[1].score AS blue_score,
       list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[1].team.id AS red_0_id, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[1].team.name AS red_0_name, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[2].team.id AS red_1_id, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[2].team.name AS red_1_name, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[1].team.id AS blue_0_id, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[1].team.name AS blue_0_name, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[2].team.id AS blue_1_id, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[2].team.name AS blue_1_name
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM match_pages)))
), cur AS (
  SELECT id, number, team_name, robot_name, organization, registered, grade, region, postcode, city, program_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
    FROM (SELECT page_id, position, landed_at, r.id AS id, r.number AS number, r.team_name AS team_name,
       r.robot_name AS robot_name, r.organization AS organization, r.registered AS registered, r.grade AS grade,
       r.location.region AS region, r.location.postcode AS postcode, r.location.city AS city,
       r.program.id AS program_id
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM team_pages))) WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT * FROM cur WHERE grade IN ('High School')
  AND id IN (SELECT team_id FROM att WHERE event_id IN (SELECT id FROM (SELECT * FROM (SELECT id, sku, name, start, "end", level, ongoing, awards_finalized, season_id, program_id, region FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, page_id DESC, position DESC) AS rn
  FROM (SELECT page_id, position, landed_at, r.id AS id, r.sku AS sku, r.name AS name,
       CASE WHEN regexp_full_match(r.start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.start AS TIMESTAMPTZ) END AS start, CASE WHEN regexp_full_match(r."end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r."end" AS TIMESTAMPTZ) END AS "end", r.level AS level, r.ongoing AS ongoing,
       r.awards_finalized AS awards_finalized, r.season.id AS season_id, r.program.id AS program_id,
       r.location.region AS region
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM event_pages))) WHERE id IS NOT NULL) WHERE rn = 1) WHERE region = 'Eastbrook Coast' AND start >= TIMESTAMPTZ '2025-09-01 00:00:00+00')))
