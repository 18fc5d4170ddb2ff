-- Character win rate at each rank tier of the player using it.
WITH seat_rows AS (
  SELECT battle_at, winner, 1 AS seat, p1_chara_id AS chara_id, p1_rank AS rank, p1_user_id AS user_id FROM replays
  UNION ALL
  SELECT battle_at, winner, 2, p2_chara_id, p2_rank, p2_user_id FROM replays
)
SELECT rank AS rank_id, chara_id, count(*) FILTER (WHERE winner = seat) AS n_wins,
       count(*) FILTER (WHERE winner <> seat) AS n_losses,
       count(*) FILTER (WHERE winner = seat) / count(*) * 100 - 50 AS winrate
FROM seat_rows WHERE winner IN (1, 2) AND rank IS NOT NULL AND chara_id IS NOT NULL
GROUP BY ALL
