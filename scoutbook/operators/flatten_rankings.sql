SELECT page_id, position, landed_at, r.id AS id, r.rank AS rank, r.wins AS wins, r.losses AS losses,
       r.ties AS ties, r.wp AS wp, r.ap AS ap, r.sp AS sp, r.high_score AS high_score,
       CAST(r.average_points AS DOUBLE) AS average_points, r.total_points AS total_points,
       r.event.id AS event_id, r.event.name AS event_name, r.event.code AS event_code,
       r.division.id AS division_id, r.team.id AS team_id, r.team.name AS team_name, r.team.code AS team_code
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM ranking_pages))
