WITH booked AS (
  SELECT DISTINCT id, scheduled, 'team' AS kind, unnest([red_0_id, red_1_id, blue_0_id, blue_1_id]) AS team_id, NULL AS event_id, NULL AS field FROM stored_matches
  UNION ALL
  SELECT id, scheduled, 'field', NULL, event_id, field FROM stored_matches WHERE event_id IS NOT NULL AND field IS NOT NULL
)
SELECT a.kind, a.team_id, a.event_id, a.field, a.id AS first_match, b.id AS second_match,
       4 * 60 - abs(epoch_us(a.scheduled) - epoch_us(b.scheduled)) / 1000000 AS overlap_seconds
FROM booked a JOIN booked b ON a.kind = b.kind AND a.id < b.id
  AND (a.team_id = b.team_id OR a.event_id = b.event_id AND a.field = b.field)
  AND abs(epoch_us(a.scheduled) - epoch_us(b.scheduled)) < 4 * 60 * 1000000
