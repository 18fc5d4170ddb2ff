-- Every release with its balance era.
WITH eras AS (
  SELECT game_version, release_date, significant_rank,
         CAST((max(CASE WHEN significant_balance_update AND release_date IS NOT NULL THEN {'day': release_date, 'version': game_version} END)
           OVER (ORDER BY release_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).version AS VARCHAR)
           AS significant_version
  FROM releases
)
SELECT game_version, release_date, significant_version, significant_rank FROM eras
