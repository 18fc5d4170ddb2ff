-- Named characters ranked by baseline win rate per scope.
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
scoped AS (SELECT CAST(NULL AS VARCHAR) AS significant_version, win_id, lose_id FROM decided
           UNION ALL SELECT significant_version, win_id, lose_id FROM decided WHERE significant_version IS NOT NULL),
wn AS (SELECT significant_version, win_id AS c, count(*) AS n FROM scoped GROUP BY ALL),
ls AS (SELECT significant_version, lose_id AS c, count(*) AS n FROM scoped GROUP BY ALL),
wr AS (SELECT wn.significant_version, wn.c, wn.n + ls.n AS n_games, wn.n / (wn.n + ls.n) * 100 - 50 AS winrate
       FROM wn JOIN ls ON wn.significant_version IS NOT DISTINCT FROM ls.significant_version AND wn.c = ls.c)
SELECT wr.significant_version, f.chara_name, wr.winrate, wr.n_games,
       CAST(rank() OVER (PARTITION BY wr.significant_version ORDER BY wr.winrate DESC) AS INTEGER) AS position
FROM wr JOIN fighters f ON f.chara_id = wr.c
