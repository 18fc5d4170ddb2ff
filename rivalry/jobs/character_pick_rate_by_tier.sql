-- Each character's share of a rank tier's seats.
WITH seat_rows AS (
  SELECT battle_at, winner, 1 AS seat, p1_chara_id AS chara_id, p1_rank AS rank, p1_user_id AS user_id FROM replays
  UNION ALL
  SELECT battle_at, winner, 2, p2_chara_id, p2_rank, p2_user_id FROM replays
),
g AS (SELECT rank AS rank_id, chara_id, count(*) AS n_seats FROM seat_rows WHERE rank IS NOT NULL GROUP BY ALL)
SELECT g.rank_id, t.rank_name, g.chara_id, g.n_seats, g.n_seats / sum(g.n_seats) OVER (PARTITION BY g.rank_id) AS share
FROM g LEFT JOIN tiers t ON t.rank_id = g.rank_id
