-- Longest run of consecutive wins per player, earliest run on ties.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, battle_at NULLS FIRST, winner NULLS FIRST, p1_user_id NULLS FIRST, p1_chara_id NULLS FIRST, p1_rank NULLS FIRST, p1_name NULLS FIRST, p1_polaris_id NULLS FIRST, p1_rating_before NULLS FIRST, p1_rating_change NULLS FIRST, p2_user_id NULLS FIRST, p2_chara_id NULLS FIRST, p2_rank NULLS FIRST, p2_name NULLS FIRST, p2_polaris_id NULLS FIRST, p2_rating_before NULLS FIRST, p2_rating_change NULLS FIRST) AS rn FROM replays) WHERE rn = 1
), seat_rows AS (
  SELECT battle_id, battle_at, winner, 1 AS seat, p1_user_id AS user_id, p1_chara_id AS chara_id, p1_rank AS rank,
         p1_name AS name, p1_polaris_id AS polaris_id, p1_rating_before AS rating_before, p1_rating_change AS rating_change FROM dd
  UNION ALL
  SELECT battle_id, battle_at, winner, 2, p2_user_id, p2_chara_id, p2_rank, p2_name, p2_polaris_id, p2_rating_before, p2_rating_change FROM dd
),
app AS (
  SELECT *, coalesce(winner = seat, FALSE) AS won, coalesce(winner IN (1, 2) AND winner <> seat, FALSE) AS lost
  FROM seat_rows WHERE user_id IS NOT NULL
),
r AS (SELECT *, sum(CASE WHEN won THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY battle_at, battle_id ROWS UNBOUNDED PRECEDING) AS run FROM app),
st AS (SELECT user_id, run, count(*) AS streak, min(battle_at) AS start_at, max(battle_at) AS end_at FROM r WHERE won GROUP BY ALL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streak DESC, run) AS rn FROM st) WHERE rn = 1),
users AS (SELECT DISTINCT user_id FROM app)
SELECT u.user_id, coalesce(b.streak, 0) AS streak, b.start_at, b.end_at FROM users u LEFT JOIN best b USING (user_id)
