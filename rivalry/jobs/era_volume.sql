-- High-level matches per era, null era a group.
WITH eras AS (
  SELECT game_version, significant_rank, release_date,
         CAST((max(CASE WHEN significant_balance_update AND release_date IS NOT NULL THEN {'day': release_date, 'version': game_version} END)
           OVER (ORDER BY release_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).version AS VARCHAR)
           AS significant_version
  FROM releases
), qualified AS (
  SELECT r.*, e.significant_version
  FROM replays r JOIN eras e ON r.game_version = e.game_version
  WHERE greatest(r.p1_rank, r.p2_rank) >= e.significant_rank
)
SELECT significant_version, count(*) AS n_games_for_version FROM qualified GROUP BY ALL
