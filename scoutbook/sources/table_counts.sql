SELECT 'stored_events' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM stored_events UNION ALL SELECT 'stored_teams' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM stored_teams UNION ALL SELECT 'stored_matches' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM stored_matches UNION ALL SELECT 'stored_rankings' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM stored_rankings
