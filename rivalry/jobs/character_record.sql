-- Wins and losses per character, all time and per era (null era kept).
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
), decided AS (
  SELECT *, CASE WHEN winner = 1 THEN p1_chara_id ELSE p2_chara_id END AS win_id,
            CASE WHEN winner = 1 THEN p2_chara_id ELSE p1_chara_id END AS lose_id
  FROM qualified WHERE winner IN (1, 2)
),
sides AS (
  SELECT significant_version, win_id AS c, 1 AS w, 0 AS l FROM decided
  UNION ALL SELECT significant_version, lose_id, 0, 1 FROM decided
)
SELECT TRUE AS all_time, CAST(NULL AS VARCHAR) AS significant_version, CAST(c AS INTEGER) AS chara_id,
       CAST(sum(w) AS BIGINT) AS n_wins, CAST(sum(l) AS BIGINT) AS n_losses
FROM sides GROUP BY c
UNION ALL
SELECT FALSE, significant_version, CAST(c AS INTEGER), CAST(sum(w) AS BIGINT), CAST(sum(l) AS BIGINT)
FROM sides GROUP BY significant_version, c
