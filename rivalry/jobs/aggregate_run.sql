-- The matchup table the nightly aggregation stores.
WITH eras AS (
  SELECT game_version, significant_rank,
         CAST((max(CASE WHEN significant_balance_update AND release_date IS NOT NULL THEN {'day': release_date, 'version': game_version} END)
           OVER (ORDER BY release_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).version AS VARCHAR)
           AS significant_version
  FROM releases
),
qualified AS (
  SELECT r.winner, r.p1_chara_id, r.p2_chara_id, e.significant_version
  FROM replays r JOIN eras e ON r.game_version = e.game_version
  WHERE greatest(r.p1_rank, r.p2_rank) >= e.significant_rank
),
decided AS (
  SELECT significant_version,
         CASE WHEN winner = 1 THEN p1_chara_id ELSE p2_chara_id END AS win_id,
         CASE WHEN winner = 1 THEN p2_chara_id ELSE p1_chara_id END AS lose_id
  FROM qualified WHERE winner IN (1, 2)
),
scoped AS (
  SELECT TRUE AS all_time, CAST(NULL AS VARCHAR) AS significant_version, win_id, lose_id FROM decided
  UNION ALL
  SELECT FALSE, significant_version, win_id, lose_id FROM decided WHERE significant_version IS NOT NULL
),
wins AS (SELECT all_time, significant_version, win_id AS c, count(*) AS n FROM scoped GROUP BY ALL),
losses AS (SELECT all_time, significant_version, lose_id AS c, count(*) AS n FROM scoped GROUP BY ALL),
baseline AS (
  SELECT w.all_time, w.significant_version, w.c, w.n / (w.n + l.n) * 100 - 50 AS r
  FROM wins w JOIN losses l
    ON w.all_time = l.all_time AND w.significant_version IS NOT DISTINCT FROM l.significant_version AND w.c = l.c
),
pair_wins AS (SELECT all_time, significant_version, win_id AS a, lose_id AS b, count(*) AS n FROM scoped GROUP BY ALL),
pair_losses AS (SELECT all_time, significant_version, lose_id AS a, win_id AS b, count(*) AS n FROM scoped GROUP BY ALL),
pair_rate AS (
  SELECT w.all_time, w.significant_version, w.a, w.b, w.n + l.n AS n_games, w.n / (w.n + l.n) * 100 - 50 AS r
  FROM pair_wins w JOIN pair_losses l
    ON w.all_time = l.all_time AND w.significant_version IS NOT DISTINCT FROM l.significant_version
   AND w.a = l.a AND w.b = l.b
)
SELECT CAST(p.a AS INTEGER) AS chara_id, CAST(p.b AS INTEGER) AS chara_id_opp,
       CAST(p.n_games AS BIGINT) AS n_games, p.r + bb.r - ba.r AS matchup_diff,
       fa.chara_name, fb.chara_name AS chara_name_opp, p.significant_version
FROM pair_rate p
JOIN baseline ba ON ba.all_time = p.all_time AND ba.significant_version IS NOT DISTINCT FROM p.significant_version AND ba.c = p.a
JOIN baseline bb ON bb.all_time = p.all_time AND bb.significant_version IS NOT DISTINCT FROM p.significant_version AND bb.c = p.b
JOIN fighters fa ON fa.chara_id = p.a
JOIN fighters fb ON fb.chara_id = p.b
