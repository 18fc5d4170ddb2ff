-- All-time pair win rates of named pairs with 95% Wilson intervals.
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
sides AS (SELECT win_id AS a, lose_id AS b, 1 AS w FROM decided UNION ALL SELECT lose_id, win_id, 0 FROM decided),
g AS (SELECT a, b, count(*) AS n, sum(w) AS wins FROM sides GROUP BY ALL),
p AS (SELECT *, wins / n AS p, 1.959963984540054 AS z FROM g)
SELECT fa.chara_name, fb.chara_name AS chara_name_opp, n AS n_games, p * 100 - 50 AS winrate,
  ((p + z * z / (2.0 * n)) - z * sqrt(p * (1 - p) / n + z * z / (4.0 * n * n))) / (1 + z * z / n) * 100 - 50 AS low,
  ((p + z * z / (2.0 * n)) + z * sqrt(p * (1 - p) / n + z * z / (4.0 * n * n))) / (1 + z * z / n) * 100 - 50 AS high
FROM p JOIN fighters fa ON fa.chara_id = p.a JOIN fighters fb ON fb.chara_id = p.b
