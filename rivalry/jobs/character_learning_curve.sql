-- Results per character by the number of earlier games its player had with it.
WITH matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, battle_at NULLS FIRST, winner NULLS FIRST, p1_user_id NULLS FIRST, p1_chara_id NULLS FIRST, p1_rank NULLS FIRST, p2_user_id NULLS FIRST, p2_chara_id NULLS FIRST, p2_rank NULLS FIRST) AS rn
    FROM replays) WHERE rn = 1
),
seats AS (
  SELECT battle_at, battle_id, 1 AS seat, winner, p1_user_id AS user_id, p1_chara_id AS chara_id, p1_rank AS rank FROM matches
  UNION ALL SELECT battle_at, battle_id, 2, winner, p2_user_id, p2_chara_id, p2_rank FROM matches
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, chara_id ORDER BY battle_at, battle_id, seat) - 1 AS before
  FROM seats WHERE user_id IS NOT NULL AND chara_id IS NOT NULL
),
steps AS (
  SELECT p.*, coalesce((SELECT max(1 << k) FROM range(40) t(k) WHERE (1 << k) <= before), 0) AS experience_from FROM placed p
)
SELECT chara_id, experience_from, count(*) AS n_games, count(DISTINCT user_id) AS n_players,
       avg(CAST(winner = seat AS INTEGER)) AS win_share, avg(rank) AS mean_rank
FROM steps WHERE winner IN (1, 2) GROUP BY ALL
