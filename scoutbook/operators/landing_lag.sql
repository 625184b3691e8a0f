WITH r AS (SELECT page_id, max(CASE WHEN regexp_full_match(r.updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.updated_at AS TIMESTAMPTZ) END) AS mu FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM match_pages)) GROUP BY page_id)
SELECT p.page_id, p.meta.path AS path, p.landed_at, r.mu AS max_updated_at,
  CAST(floor((epoch_us(p.landed_at) - epoch_us(r.mu)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM match_pages p LEFT JOIN r ON r.page_id = p.page_id
