SELECT page_id, position, landed_at, r.id AS id, r.number AS number, r.team_name AS team_name,
       r.robot_name AS robot_name, r.organization AS organization, r.registered AS registered, r.grade AS grade,
       r.location.region AS region, r.location.postcode AS postcode, r.location.city AS city,
       r.program.id AS program_id
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM team_pages))
