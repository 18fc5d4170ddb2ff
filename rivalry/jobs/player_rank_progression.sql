-- First time each player played at each rank, over every stored row.
WITH s AS (
  SELECT battle_at, p1_user_id AS user_id, p1_rank AS rank FROM replays
  UNION ALL SELECT battle_at, p2_user_id, p2_rank FROM replays
)
SELECT s.user_id, s.rank AS rank_id, t.rank_name, min(s.battle_at) AS first_at, count(*) AS n_games
FROM s LEFT JOIN tiers t ON t.rank_id = s.rank
WHERE s.user_id IS NOT NULL AND s.rank IS NOT NULL GROUP BY ALL
