-- Exact distinct and first-day players per UTC day.
WITH seat_rows AS (
  SELECT battle_at, winner, 1 AS seat, p1_chara_id AS chara_id, p1_rank AS rank, p1_user_id AS user_id FROM replays
  UNION ALL
  SELECT battle_at, winner, 2, p2_chara_id, p2_rank, p2_user_id FROM replays
),
ud AS (SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor(battle_at / 86400) AS INTEGER) AS day
       FROM seat_rows),
firsts AS (SELECT user_id, min(day) AS day FROM ud WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT ud.day, count(ud.user_id) AS n_players, count(*) FILTER (WHERE f.day = ud.day) AS n_new
FROM ud LEFT JOIN firsts f USING (user_id) GROUP BY ud.day
