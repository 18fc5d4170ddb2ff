-- Runs of matches between the same two players at most 600 seconds apart.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, battle_at NULLS FIRST, winner NULLS FIRST, p1_user_id NULLS FIRST, p2_user_id NULLS FIRST) AS rn FROM replays) WHERE rn = 1
),
m AS (SELECT least(p1_user_id, p2_user_id) AS user_lo, greatest(p1_user_id, p2_user_id) AS user_hi, battle_at, battle_id,
             CASE WHEN p1_user_id < p2_user_id THEN 1 ELSE 2 END AS lo_seat, winner
      FROM dd WHERE p1_user_id IS NOT NULL AND p2_user_id IS NOT NULL AND p1_user_id <> p2_user_id),
f AS (SELECT *, CASE WHEN lag(battle_at) OVER w IS NULL OR battle_at - lag(battle_at) OVER w > 600 THEN 1 ELSE 0 END AS new
      FROM m WINDOW w AS (PARTITION BY user_lo, user_hi ORDER BY battle_at, battle_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_lo, user_hi ORDER BY battle_at, battle_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_lo, user_hi, min(battle_at) AS start_at, max(battle_at) AS end_at, count(*) AS n_matches,
       count(*) FILTER (WHERE winner = lo_seat) AS wins_lo, count(*) FILTER (WHERE winner IN (1, 2) AND winner <> lo_seat) AS wins_hi
FROM s GROUP BY user_lo, user_hi, sid HAVING count(*) >= 2
