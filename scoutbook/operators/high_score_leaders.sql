SELECT * FROM (
  SELECT match_id, color, event_id, score, rank() OVER (ORDER BY score DESC) AS rank, slot_0 AS team_0_id, slot_1 AS team_1_id
  FROM (SELECT id AS match_id, event_id, 'red' AS color, red_score AS score, blue_score AS opponent_score, red_0_id AS slot_0, red_1_id AS slot_1, scored FROM stored_matches
UNION ALL
SELECT id, event_id, 'blue', blue_score, red_score, blue_0_id, blue_1_id, scored FROM stored_matches) WHERE scored = true AND score IS NOT NULL AND opponent_score IS NOT NULL
) WHERE rank <= 20
