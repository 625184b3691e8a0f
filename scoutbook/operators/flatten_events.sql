SELECT page_id, position, landed_at, r.id AS id, r.sku AS sku, r.name AS name,
       CASE WHEN regexp_full_match(r.start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r.start AS TIMESTAMPTZ) END AS start, CASE WHEN regexp_full_match(r."end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(r."end" AS TIMESTAMPTZ) END AS "end", r.level AS level, r.ongoing AS ongoing,
       r.awards_finalized AS awards_finalized, r.season.id AS season_id, r.program.id AS program_id,
       r.location.region AS region
FROM (SELECT page_id, landed_at, meta, CAST(i AS INTEGER) AS position, data[i + 1] AS r FROM (SELECT *, unnest(range(len(data))) AS i FROM event_pages))
