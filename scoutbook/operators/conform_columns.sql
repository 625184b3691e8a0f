SELECT 'stored' AS source, NULL::BIGINT AS page_id, NULL::INTEGER AS position, id, round, instance, matchnum, scheduled, started, field, scored, name, updated_at, event_id, event_code, division_id, red_score, blue_score, red_0_id, red_0_name, red_1_id, red_1_name, blue_0_id, blue_0_name, blue_1_id, blue_1_name FROM stored_matches
UNION ALL
SELECT 'landed', page_id, position, id, round, instance, matchnum, scheduled, started, field, scored, name, updated_at, event_id, event_code, division_id, red_score, blue_score, red_0_id, red_0_name, red_1_id, red_1_name, blue_0_id, blue_0_name, blue_1_id, blue_1_name FROM (SELECT page_id, position, landed_at, r.id AS id, r.round AS round, r.instance AS instance,
       r.matchnum AS matchnum, CASE WHEN regexp_full_match(r.scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.scheduled AS TIMESTAMPTZ) END AS scheduled, CASE WHEN regexp_full_match(r.started, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.started AS TIMESTAMPTZ) END AS started,
       r.field AS field, r.scored AS scored, r.name AS name, CASE WHEN regexp_full_match(r.updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.updated_at AS TIMESTAMPTZ) END AS updated_at,
       r.event.id AS event_id, r.event.code AS event_code, r.division.id AS division_id,
       list_filter(r.alliances, lambda a: a.color = 'red')[1].score AS red_score,
       list_filter(r.alliances, lambda a: a.color = 'blue')[1].score AS blue_score,
       list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[1].team.id AS red_0_id, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[1].team.name AS red_0_name, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[2].team.id AS red_1_id, list_filter(r.alliances, lambda a: a.color = 'red')[1].teams[2].team.name AS red_1_name, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[1].team.id AS blue_0_id, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[1].team.name AS blue_0_name, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[2].team.id AS blue_1_id, list_filter(r.alliances, lambda a: a.color = 'blue')[1].teams[2].team.name AS blue_1_name
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM match_pages)))
