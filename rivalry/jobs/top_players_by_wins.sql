-- The 100 players with most high-level wins.
WITH eras AS (SELECT game_version, significant_rank FROM releases),
q AS (SELECT r.* FROM replays r JOIN eras e USING (game_version)
      WHERE greatest(r.p1_rank, r.p2_rank) >= e.significant_rank AND r.winner IN (1, 2)),
s AS (SELECT p1_user_id AS user_id, winner = 1 AS won FROM q UNION ALL SELECT p2_user_id, winner = 2 FROM q),
g AS (SELECT user_id, count(*) FILTER (WHERE won) AS n_wins, count(*) FILTER (WHERE NOT won) AS n_losses
      FROM s WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_wins DESC, n_losses, user_id) AS INTEGER) AS position, user_id, n_wins, n_losses
FROM g ORDER BY n_wins DESC, n_losses, user_id LIMIT 100
