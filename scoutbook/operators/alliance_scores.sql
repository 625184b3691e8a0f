SELECT match_id, event_id, color, score, opponent_score, score - opponent_score AS margin FROM (SELECT id AS match_id, event_id, 'red' AS color, red_score AS score, blue_score AS opponent_score, red_0_id AS slot_0, red_1_id AS slot_1, scored FROM stored_matches
UNION ALL
SELECT id, event_id, 'blue', blue_score, red_score, blue_0_id, blue_1_id, scored FROM stored_matches)
