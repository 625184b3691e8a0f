SELECT least(slot_0, slot_1) AS team_a, greatest(slot_0, slot_1) AS team_b, count(*) AS matches,
  CAST(sum(CASE WHEN score > opponent_score THEN 1 ELSE 0 END) AS BIGINT) AS wins, avg(score) AS mean_score
FROM (SELECT id AS match_id, event_id, 'red' AS color, red_score AS score, blue_score AS opponent_score, red_0_id AS slot_0, red_1_id AS slot_1, scored FROM stored_matches
UNION ALL
SELECT id, event_id, 'blue', blue_score, red_score, blue_0_id, blue_1_id, scored FROM stored_matches) WHERE scored = true AND score IS NOT NULL AND opponent_score IS NOT NULL
  AND slot_0 IS NOT NULL AND slot_1 IS NOT NULL AND slot_0 <> slot_1
GROUP BY 1, 2
