-- Players of each release by their highest rank in it.
WITH seats AS (
  SELECT game_version, p1_user_id AS user_id, p1_rank AS rank_id FROM replays
  UNION ALL SELECT game_version, p2_user_id, p2_rank FROM replays
),
best AS (SELECT game_version, user_id, max(rank_id) AS rank_id FROM seats WHERE user_id IS NOT NULL GROUP BY ALL),
standing AS (SELECT game_version, rank_id, count(*) AS n FROM best WHERE rank_id IS NOT NULL GROUP BY ALL)
SELECT s.game_version, s.rank_id, rank_name, n AS n_players,
       (SELECT sum(n) FROM standing o WHERE o.game_version = s.game_version AND o.rank_id >= s.rank_id)
         / (SELECT sum(n) FROM standing o WHERE o.game_version = s.game_version) AS top_share,
       s.rank_id >= significant_rank AS high_level
FROM standing s JOIN releases USING (game_version) LEFT JOIN tiers USING (rank_id)
