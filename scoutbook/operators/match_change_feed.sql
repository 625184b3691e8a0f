WITH n AS (WITH v AS (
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
)
SELECT id, round, instance, matchnum, scheduled, started, field, scored, name, updated_at, event_id, event_code, division_id, red_score, blue_score, red_0_id, red_0_name, red_1_id, red_1_name, blue_0_id, blue_0_name, blue_1_id, blue_1_name FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, src DESC, landed_at DESC NULLS LAST, page_id DESC NULLS LAST, position DESC NULLS LAST) AS rn FROM v WHERE id IS NOT NULL
) WHERE rn = 1)
SELECT n.id, n.event_id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change,
  o.red_score AS old_red_score, n.red_score AS new_red_score, o.blue_score AS old_blue_score, n.blue_score AS new_blue_score,
  o.scored AS old_scored, n.scored AS new_scored, o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
FROM n LEFT JOIN stored_matches o ON n.id = o.id
WHERE o.id IS NULL OR NOT (n.id IS NOT DISTINCT FROM o.id AND n.round IS NOT DISTINCT FROM o.round AND n.instance IS NOT DISTINCT FROM o.instance AND n.matchnum IS NOT DISTINCT FROM o.matchnum AND n.scheduled IS NOT DISTINCT FROM o.scheduled AND n.started IS NOT DISTINCT FROM o.started AND n.field IS NOT DISTINCT FROM o.field AND n.scored IS NOT DISTINCT FROM o.scored AND n.name IS NOT DISTINCT FROM o.name AND n.updated_at IS NOT DISTINCT FROM o.updated_at AND n.event_id IS NOT DISTINCT FROM o.event_id AND n.event_code IS NOT DISTINCT FROM o.event_code AND n.division_id IS NOT DISTINCT FROM o.division_id AND n.red_score IS NOT DISTINCT FROM o.red_score AND n.blue_score IS NOT DISTINCT FROM o.blue_score AND n.red_0_id IS NOT DISTINCT FROM o.red_0_id AND n.red_0_name IS NOT DISTINCT FROM o.red_0_name AND n.red_1_id IS NOT DISTINCT FROM o.red_1_id AND n.red_1_name IS NOT DISTINCT FROM o.red_1_name AND n.blue_0_id IS NOT DISTINCT FROM o.blue_0_id AND n.blue_0_name IS NOT DISTINCT FROM o.blue_0_name AND n.blue_1_id IS NOT DISTINCT FROM o.blue_1_id AND n.blue_1_name IS NOT DISTINCT FROM o.blue_1_name)
