-- Matchup scores within bands of six rank tiers.
WITH decided AS (
  SELECT CAST(floor(greatest(p1_rank, p2_rank) / 6) * 6 AS BIGINT) AS band,
         CASE WHEN winner = 1 THEN p1_chara_id ELSE p2_chara_id END AS win_id,
         CASE WHEN winner = 1 THEN p2_chara_id ELSE p1_chara_id END AS lose_id
  FROM replays WHERE winner IN (1, 2) AND greatest(p1_rank, p2_rank) IS NOT NULL
),
base AS (
  SELECT band, id, sum(w) AS w, sum(1 - w) AS l
  FROM (SELECT band, win_id AS id, 1 AS w FROM decided UNION ALL SELECT band, lose_id, 0 FROM decided) GROUP BY ALL
),
rated AS (SELECT band, id, w / (w + l) * 100 - 50 AS r FROM base WHERE w > 0 AND l > 0),
pairs AS (
  SELECT w.band, w.win_id AS a, w.lose_id AS b, w.n AS w, l.n AS l
  FROM (SELECT band, win_id, lose_id, count(*) AS n FROM decided GROUP BY ALL) w
  JOIN (SELECT band, win_id, lose_id, count(*) AS n FROM decided GROUP BY ALL) l
    ON w.band = l.band AND w.win_id = l.lose_id AND w.lose_id = l.win_id
)
SELECT p.band AS band_low, a AS chara_id, b AS chara_id_opp, p.w + p.l AS n_games,
       p.w / (p.w + p.l) * 100 - 50 + rb.r - ra.r AS matchup_diff, f.chara_name, g.chara_name AS chara_name_opp
FROM pairs p JOIN rated ra ON ra.band = p.band AND ra.id = a JOIN rated rb ON rb.band = p.band AND rb.id = b
JOIN fighters f ON f.chara_id = a JOIN fighters g ON g.chara_id = b
