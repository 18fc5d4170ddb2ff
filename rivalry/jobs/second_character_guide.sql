-- Points gained by changing to a second character wherever it does better, weighted by how often opponents are met.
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
scoped AS (
  SELECT CAST(NULL AS VARCHAR) AS significant_version, win_id, lose_id FROM decided
  UNION ALL SELECT significant_version, win_id, lose_id FROM decided WHERE significant_version IS NOT NULL
),
w AS (SELECT significant_version, win_id AS a, lose_id AS b, count(*) AS n FROM scoped GROUP BY ALL),
l AS (SELECT significant_version, lose_id AS a, win_id AS b, count(*) AS n FROM scoped GROUP BY ALL),
r AS (
  SELECT w.significant_version AS era, w.a, w.b, w.n / (w.n + l.n) * 100 - 50 AS r
  FROM w JOIN l ON w.significant_version IS NOT DISTINCT FROM l.significant_version AND w.a = l.a AND w.b = l.b
),
met AS (
  SELECT significant_version AS era, id, count(*) AS n
  FROM (SELECT significant_version, unnest([win_id, lose_id]) AS id FROM scoped) WHERE id IS NOT NULL GROUP BY ALL
),
shares AS (SELECT era, id, n / sum(n) OVER (PARTITION BY era) AS share FROM met)
SELECT x.era AS significant_version, x.a AS chara_id, y.a AS chara_id_second, f.chara_name, g.chara_name AS chara_name_second,
       count(*) FILTER (y.r > x.r) AS n_better, sum(share * greatest(0, y.r - x.r)) AS gain
FROM r x JOIN r y ON x.era IS NOT DISTINCT FROM y.era AND x.b = y.b AND x.a <> y.a
JOIN shares s ON s.era IS NOT DISTINCT FROM x.era AND s.id = x.b
JOIN fighters f ON f.chara_id = x.a JOIN fighters g ON g.chara_id = y.a
GROUP BY ALL
