SELECT id, event_id, division_id, team_name, rank, wins, losses, ties, wp, ap, sp,
  high_score, average_points, total_points,
  row_number() OVER (PARTITION BY event_id, division_id ORDER BY rank NULLS LAST, id) AS seq
FROM stored_rankings
