-- All and high-level matches per UTC day.
WITH eras AS (
  SELECT game_version, significant_rank, release_date,
         CAST((max(CASE WHEN significant_balance_update AND release_date IS NOT NULL THEN {'day': release_date, 'version': game_version} END)
           OVER (ORDER BY release_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).version AS VARCHAR)
           AS significant_version
  FROM releases
)
SELECT DATE '1970-01-01' + CAST(floor(r.battle_at / 86400) AS INTEGER) AS day, count(*) AS n_games,
       count(*) FILTER (WHERE greatest(r.p1_rank, r.p2_rank) >= e.significant_rank) AS n_qualified
FROM replays r LEFT JOIN eras e ON r.game_version = e.game_version
GROUP BY ALL
