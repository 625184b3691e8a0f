WITH p AS (SELECT id, red_score, blue_score,
    list_distinct(list_filter([red_0_id, red_1_id], lambda x: x IS NOT NULL)) AS red,
    list_distinct(list_filter([blue_0_id, blue_1_id], lambda x: x IS NOT NULL)) AS blue
  FROM stored_matches WHERE scored = true AND red_score IS NOT NULL AND blue_score IS NOT NULL),
pairs AS (SELECT id, red_score, blue_score, r, b FROM (SELECT id, red_score, blue_score, unnest(red) AS r, blue FROM p), unnest(blue) AS t(b) WHERE r <> b),
m AS (SELECT id, team_a, team_b, s.sa AS sa, s.sb AS sb FROM (
        SELECT id, least(r, b) AS team_a, greatest(r, b) AS team_b,
               min(struct_pack(sa := CASE WHEN r < b THEN red_score ELSE blue_score END,
                               sb := CASE WHEN r < b THEN blue_score ELSE red_score END)) AS s
        FROM pairs GROUP BY ALL))
SELECT team_a, team_b, count(*) AS meetings, CAST(sum(CASE WHEN sa > sb THEN 1 ELSE 0 END) AS BIGINT) AS a_wins,
  CAST(sum(CASE WHEN sa < sb THEN 1 ELSE 0 END) AS BIGINT) AS b_wins, CAST(sum(CASE WHEN sa = sb THEN 1 ELSE 0 END) AS BIGINT) AS ties
FROM m GROUP BY team_a, team_b
