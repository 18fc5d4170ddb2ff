-- Display-name periods per player. Copies of a match on one page that differ count as their smallest names and players.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, battle_at NULLS FIRST,
    p1_user_id NULLS FIRST, p1_name NULLS FIRST, p2_user_id NULLS FIRST, p2_name NULLS FIRST) AS rn FROM replays) WHERE rn = 1
),
app AS (
  SELECT battle_at, battle_id, 1 AS seat, p1_user_id AS user_id, p1_name AS name FROM dd WHERE p1_user_id IS NOT NULL
  UNION ALL SELECT battle_at, battle_id, 2, p2_user_id, p2_name FROM dd WHERE p2_user_id IS NOT NULL
),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w THEN 1 ELSE 0 END AS new
      FROM app WINDOW w AS (PARTITION BY user_id ORDER BY battle_at, battle_id, seat)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY battle_at, battle_id, seat ROWS UNBOUNDED PRECEDING) AS pid FROM f),
p AS (SELECT user_id, pid, any_value(name) AS name, min(battle_at) AS valid_from, count(*) AS n_games FROM s GROUP BY ALL)
SELECT user_id, name, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, n_games
FROM p WINDOW w AS (PARTITION BY user_id ORDER BY pid)
