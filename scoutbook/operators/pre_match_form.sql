WITH v AS (
  SELECT id, round, instance, matchnum, scheduled, started, field, scored, name, updated_at, event_id, event_code, division_id, red_score, blue_score, red_0_id, red_0_name, red_1_id, red_1_name, blue_0_id, blue_0_name, blue_1_id, blue_1_name, 0 AS src, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS page_id, NULL::INTEGER AS position FROM stored_matches
  UNION ALL
  SELECT id, round, instance, matchnum, scheduled, started, field, scored, name, updated_at, event_id, event_code, division_id, red_score, blue_score, red_0_id, red_0_name, red_1_id, red_1_name, blue_0_id, blue_0_name, blue_1_id, blue_1_name, 1 AS src, landed_at, page_id, position FROM (SELECT page_id, position, landed_at, r.id AS id, r.round AS round, r.instance AS instance,
       r.matchnum AS matchnum, CASE WHEN regexp_full_match(r.scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.scheduled AS TIMESTAMPTZ) END AS scheduled, CASE WHEN regexp_full_match(r.started, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.started AS TIMESTAMPTZ) END AS started,
       r.field AS field, r.scored AS scored, r.name AS name, CASE WHEN regexp_full_match(r.updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.updated_at AS TIMESTAMPTZ) END AS updated_at,
       r.event.id AS event_id, r.event.code AS event_code, r.division.id AS division_id,
       list_filter(r.alliances, lambda a: a.color = 'red')[1].score AS red_score,
       list_filter(r.alliances, lambda a: a.color = 'blue')[1].score AS blue_score,
       list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[1].team.id AS red_0_id, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[1].team.name AS red_0_name, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[2].team.id AS red_1_id, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[2].team.name AS red_1_name, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[1].team.id AS blue_0_id, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[1].team.name AS blue_0_name, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[2].team.id AS blue_1_id, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[2].team.name AS blue_1_name
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM match_pages)))
), m AS (
  SELECT *, coalesce(started, scheduled) AS t, coalesce(scored AND red_score IS NOT NULL AND blue_score IS NOT NULL, false) AS counts FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, src DESC, landed_at DESC NULLS LAST, page_id DESC NULLS LAST, position DESC NULLS LAST) AS rn FROM v WHERE id IS NOT NULL
  ) WHERE rn = 1
), games AS (
  SELECT DISTINCT id AS match_id, color, team_id, event_id, t, counts, own, other FROM (
    SELECT id, 'red' AS color, unnest([red_0_id, red_1_id]) AS team_id, event_id, t, counts, red_score AS own, blue_score AS other FROM m
    UNION ALL
    SELECT id, 'blue', unnest([blue_0_id, blue_1_id]), event_id, t, counts, blue_score, red_score FROM m
  ) WHERE team_id IS NOT NULL
), form AS (
  SELECT g.match_id, g.color, g.team_id, count(e.match_id) AS played, count(*) FILTER (e.own > e.other) AS wins,
         count(*) FILTER (e.own = e.other) AS ties, avg(e.own) AS mean_score
  FROM games g LEFT JOIN games e ON e.team_id = g.team_id AND e.t < g.t AND e.counts GROUP BY ALL
), ranks AS (
  SELECT landed_at, page_id, i AS position, data[i + 1].team.id AS team_id, data[i + 1].rank AS rank, data[i + 1].event.id AS event_id
  FROM (SELECT *, unnest(range(len(data))) AS i FROM ranking_pages)
), last AS (
  SELECT g.match_id, g.color, g.team_id, r.rank AS last_rank, r.event_id AS last_rank_event_id,
         row_number() OVER (PARTITION BY g.match_id, g.color, g.team_id ORDER BY r.landed_at DESC, r.page_id DESC, r.position DESC) AS rn
  FROM games g JOIN ranks r ON r.team_id = g.team_id AND r.landed_at < g.t
)
SELECT g.match_id, g.color, g.team_id, g.event_id, played, wins, ties, mean_score, last_rank, last_rank_event_id
FROM games g JOIN form USING (match_id, color, team_id)
LEFT JOIN (SELECT * FROM last WHERE rn = 1) USING (match_id, color, team_id)
