WITH refs AS (
  SELECT 'stored_matches' AS table_name, id AS row_id, 'event_id' AS column_name, event_id AS missing_id, 'e' AS kind FROM stored_matches
  UNION ALL SELECT 'stored_rankings', id, 'event_id', event_id, 'e' FROM stored_rankings
  UNION ALL SELECT 'stored_rankings', id, 'team_id', team_id, 't' FROM stored_rankings
  UNION ALL SELECT 'stored_matches', id, 'red_0_id', red_0_id, 't' FROM stored_matches
  UNION ALL SELECT 'stored_matches', id, 'red_1_id', red_1_id, 't' FROM stored_matches
  UNION ALL SELECT 'stored_matches', id, 'blue_0_id', blue_0_id, 't' FROM stored_matches
  UNION ALL SELECT 'stored_matches', id, 'blue_1_id', blue_1_id, 't' FROM stored_matches)
SELECT table_name, row_id, column_name, missing_id FROM refs
WHERE missing_id IS NOT NULL AND ((kind = 'e' AND missing_id NOT IN (SELECT id FROM stored_events))
                               OR (kind = 't' AND missing_id NOT IN (SELECT id FROM stored_teams)))
