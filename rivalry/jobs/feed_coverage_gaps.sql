-- Cursors of the feed window without a good page.
WITH classified AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_pages
),
win AS (SELECT unnest(generate_series(min(cursor), max(cursor), 700)) AS cursor FROM feed_pages),
per AS (SELECT cursor, count(*) AS n, count(*) FILTER (WHERE reason IS NULL) AS good FROM classified GROUP BY cursor)
SELECT w.cursor, coalesce(p.n, 0) AS n_fetches FROM win w LEFT JOIN per p USING (cursor) WHERE coalesce(p.good, 0) = 0
