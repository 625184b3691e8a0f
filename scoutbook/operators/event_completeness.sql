SELECT e.id, coalesce(m.n, 0) AS n_matches, coalesce(m.s, 0) AS n_scored, coalesce(r.n, 0) AS n_rankings,
  coalesce(m.n, 0) > 0 AND coalesce(m.s, 0) = coalesce(m.n, 0) AS matches_complete,
  coalesce(e.awards_finalized, false) AND coalesce(r.n, 0) > 0 AS rankings_complete
FROM stored_events e
LEFT JOIN (SELECT event_id, count(*) AS n, CAST(sum(CASE WHEN scored = true AND red_score IS NOT NULL AND blue_score IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS s FROM stored_matches GROUP BY 1) m ON m.event_id = e.id
LEFT JOIN (SELECT event_id, count(*) AS n FROM stored_rankings GROUP BY 1) r ON r.event_id = e.id
