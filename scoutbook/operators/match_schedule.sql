SELECT event_id, id, round, matchnum, name, field, red_0_name, red_1_name, red_score,
  blue_0_name, blue_1_name, blue_score,
  row_number() OVER (PARTITION BY event_id ORDER BY round NULLS LAST, matchnum NULLS LAST, id NULLS LAST) AS seq
FROM stored_matches
