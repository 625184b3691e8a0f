WITH slots AS (SELECT id AS match_id, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team_id FROM stored_matches),
active AS (SELECT DISTINCT team_id FROM slots WHERE team_id IS NOT NULL),
t AS (SELECT id AS team_id, region FROM stored_teams),
a AS (SELECT region, count(*) AS teams, CAST(sum(CASE WHEN team_id IN (SELECT team_id FROM active) THEN 1 ELSE 0 END) AS BIGINT) AS active_teams FROM t GROUP BY region),
m AS (SELECT t.region, count(DISTINCT s.match_id) AS matches FROM slots s JOIN t ON s.team_id = t.team_id GROUP BY t.region),
w AS (SELECT t.region, avg(r.wins) AS mean_wins FROM stored_rankings r JOIN t ON r.team_id = t.team_id GROUP BY t.region)
SELECT a.region, a.teams, a.active_teams, coalesce(m.matches, 0) AS matches, w.mean_wins
FROM a LEFT JOIN m ON a.region IS NOT DISTINCT FROM m.region LEFT JOIN w ON a.region IS NOT DISTINCT FROM w.region
