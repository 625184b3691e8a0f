SELECT match_id, event_id, color, team_id FROM (
  SELECT match_id, event_id, color,
    unnest(CASE WHEN slot_0 IS NOT DISTINCT FROM slot_1 THEN [slot_0] ELSE [slot_0, slot_1] END) AS team_id FROM (SELECT id AS match_id, event_id, 'red' AS color, red_score AS score, blue_score AS opponent_score, red_0_id AS slot_0, red_1_id AS slot_1, scored FROM stored_matches
UNION ALL
SELECT id, event_id, 'blue', blue_score, red_score, blue_0_id, blue_1_id, scored FROM stored_matches))
