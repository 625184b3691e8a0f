SELECT team_id, match_id, event_id, color,
  CASE WHEN other IS NOT NULL AND other <> team_id THEN other END AS partner_id, score, opponent_score,
  CASE WHEN scored = true AND score IS NOT NULL AND opponent_score IS NOT NULL THEN
    CASE WHEN score > opponent_score THEN 'win' WHEN score < opponent_score THEN 'loss' ELSE 'tie' END END AS result
FROM (
  SELECT *, slot_0 AS team_id, slot_1 AS other FROM (SELECT id AS match_id, event_id, 'red' AS color, red_score AS score, blue_score AS opponent_score, red_0_id AS slot_0, red_1_id AS slot_1, scored FROM stored_matches
UNION ALL
SELECT id, event_id, 'blue', blue_score, red_score, blue_0_id, blue_1_id, scored FROM stored_matches)
  UNION ALL
  SELECT *, slot_1, slot_0 FROM (SELECT id AS match_id, event_id, 'red' AS color, red_score AS score, blue_score AS opponent_score, red_0_id AS slot_0, red_1_id AS slot_1, scored FROM stored_matches
UNION ALL
SELECT id, event_id, 'blue', blue_score, red_score, blue_0_id, blue_1_id, scored FROM stored_matches) WHERE slot_0 IS DISTINCT FROM slot_1
) WHERE team_id IS NOT NULL
