SELECT 'events' AS listing, page_id, landed_at, meta.current_page AS page_number, position, r.id AS record_id FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM event_pages)) UNION ALL SELECT 'teams' AS listing, page_id, landed_at, meta.current_page AS page_number, position, r.id AS record_id FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM team_pages)) UNION ALL SELECT 'matches' AS listing, page_id, landed_at, meta.current_page AS page_number, position, r.id AS record_id FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM match_pages)) UNION ALL SELECT 'rankings' AS listing, page_id, landed_at, meta.current_page AS page_number, position, r.id AS record_id FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM ranking_pages))
