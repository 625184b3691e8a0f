SELECT team_id, team_name,
  CAST(sum(wins) AS BIGINT) AS total_wins, CAST(sum(losses) AS BIGINT) AS total_losses,
  CAST(sum(wp) AS BIGINT) AS total_wp, CAST(sum(ap) AS BIGINT) AS total_ap, CAST(sum(sp) AS BIGINT) AS total_sp,
  avg(wins) AS avg_wins, avg(losses) AS avg_losses, avg(wp) AS avg_wp, avg(ap) AS avg_ap, avg(sp) AS avg_sp
FROM stored_rankings GROUP BY team_id, team_name ORDER BY total_wp DESC NULLS LAST
