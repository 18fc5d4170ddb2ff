-- Per release and character: baseline win rate and change from the previous rated release.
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
wn AS (SELECT game_version, win_id AS c, count(*) AS n FROM decided GROUP BY ALL),
ls AS (SELECT game_version, lose_id AS c, count(*) AS n FROM decided GROUP BY ALL),
wr AS (SELECT wn.game_version, wn.c, wn.n + ls.n AS n_games, wn.n / (wn.n + ls.n) * 100 - 50 AS winrate
       FROM wn JOIN ls ON wn.game_version = ls.game_version AND wn.c = ls.c)
SELECT wr.game_version, v.release_date, CAST(wr.c AS INTEGER) AS chara_id, CAST(wr.n_games AS BIGINT) AS n_games, wr.winrate,
       lag(wr.winrate) OVER (PARTITION BY wr.c ORDER BY v.release_date, wr.game_version) AS previous_winrate,
       wr.winrate - lag(wr.winrate) OVER (PARTITION BY wr.c ORDER BY v.release_date, wr.game_version) AS change
FROM wr JOIN releases v ON v.game_version = wr.game_version
