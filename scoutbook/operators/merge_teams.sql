WITH v AS (
  SELECT id, number, team_name, robot_name, organization, registered, grade, region, postcode, city, program_id, 0 AS src, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS page_id, NULL::INTEGER AS position FROM stored_teams
  UNION ALL
  SELECT id, number, team_name, robot_name, organization, registered, grade, region, postcode, city, program_id, 1 AS src, landed_at, page_id, position FROM (SELECT page_id, position, landed_at, r.id AS id, r.number AS number, r.team_name AS team_name,
       r.robot_name AS robot_name, r.organization AS organization, r.registered AS registered, r.grade AS grade,
       r.location.region AS region, r.location.postcode AS postcode, r.location.city AS city,
       r.program.id AS program_id
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM team_pages)))
)
SELECT id, number, team_name, robot_name, organization, registered, grade, region, postcode, city, program_id FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, landed_at DESC NULLS LAST, page_id DESC NULLS LAST, position DESC NULLS LAST) AS rn FROM v WHERE id IS NOT NULL
) WHERE rn = 1
