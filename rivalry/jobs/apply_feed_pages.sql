-- Ledger of all fetches: outcome, records, and matches that no earlier good fetch and no stored row has.
WITH classified AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' ELSE 'applied' END AS outcome
  FROM feed_pages
),
elements AS (
  SELECT fetch_id, fetched_at, unnest(from_json(body, '["JSON"]')) AS el FROM classified WHERE outcome = 'applied'
),
records AS (SELECT fetch_id, fetched_at, json_extract_string(el, '$.battle_id') AS battle_id FROM elements WHERE json_type(el) = 'OBJECT'),
firsts AS (
  SELECT battle_id, first(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id FROM records
  WHERE battle_id IS NOT NULL AND battle_id NOT IN (SELECT battle_id FROM replays WHERE battle_id IS NOT NULL) GROUP BY battle_id
)
SELECT c.fetch_id, c.cursor, c.outcome, coalesce(r.n, 0) AS n_records, coalesce(f.n, 0) AS n_new
FROM classified c
LEFT JOIN (SELECT fetch_id, count(*) AS n FROM records GROUP BY ALL) r USING (fetch_id)
LEFT JOIN (SELECT fetch_id, count(*) AS n FROM firsts GROUP BY ALL) f USING (fetch_id)
