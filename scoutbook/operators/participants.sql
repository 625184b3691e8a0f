SELECT DISTINCT event_id, team_id FROM (
  SELECT event_id, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team_id FROM stored_matches)
WHERE team_id IS NOT NULL
