-- Fetches that cannot be ingested, with the reason.
WITH classified AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_pages
)
SELECT fetch_id, cursor, fetched_at, status, reason FROM classified WHERE reason IS NOT NULL
