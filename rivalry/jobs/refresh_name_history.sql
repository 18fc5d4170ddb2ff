-- Display-name periods per player over stored matches and feed records, numbered in time order.
WITH classified AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_pages
),
elements AS (
  SELECT cursor, unnest(from_json(body, '["JSON"]')) AS el FROM classified WHERE reason IS NULL
),
records AS (
  SELECT TRY_CAST(json_extract_string(el, '$.battle_at') AS BIGINT) AS battle_at, json_extract_string(el, '$.battle_id') AS battle_id,
    cursor AS page, 1 AS from_feed,
    TRY_CAST(json_extract_string(el, '$.p1_user_id') AS BIGINT) AS p1_user_id, json_extract_string(el, '$.p1_name') AS p1_name,
    TRY_CAST(json_extract_string(el, '$.p2_user_id') AS BIGINT) AS p2_user_id, json_extract_string(el, '$.p2_name') AS p2_name
  FROM elements WHERE json_type(el) = 'OBJECT'
),
both_sources AS (
  SELECT battle_at, battle_id, page, 0 AS from_feed, p1_user_id, p1_name, p2_user_id, p2_name FROM replays
  UNION ALL SELECT * FROM records WHERE battle_at IS NOT NULL AND battle_id IS NOT NULL
),
dd AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, from_feed, battle_at NULLS FIRST,
    p1_user_id NULLS FIRST, p1_name NULLS FIRST, p2_user_id NULLS FIRST, p2_name NULLS FIRST) AS rn FROM both_sources) WHERE rn = 1
),
app AS (
  SELECT battle_at, battle_id, 1 AS seat, p1_user_id AS user_id, p1_name AS name FROM dd WHERE p1_user_id IS NOT NULL
  UNION ALL SELECT battle_at, battle_id, 2, p2_user_id, p2_name FROM dd WHERE p2_user_id IS NOT NULL
),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w THEN 1 ELSE 0 END AS new
      FROM app WINDOW w AS (PARTITION BY user_id ORDER BY battle_at, battle_id, seat)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY battle_at, battle_id, seat ROWS UNBOUNDED PRECEDING) AS pid FROM f),
p AS (SELECT user_id, pid, any_value(name) AS name, min(battle_at) AS valid_from, count(*) AS n_games FROM s GROUP BY ALL)
SELECT user_id, CAST(pid AS INTEGER) AS period_no, name, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, n_games
FROM p WINDOW w AS (PARTITION BY user_id ORDER BY pid)
