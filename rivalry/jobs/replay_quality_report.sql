-- Store rows breaking each data rule.
WITH t AS (
  SELECT r.*, v.game_version IS NOT NULL AS known, f1.chara_id IS NOT NULL AS named1, f2.chara_id IS NOT NULL AS named2
  FROM replays r
  LEFT JOIN (SELECT DISTINCT game_version FROM releases) v ON v.game_version = r.game_version
  LEFT JOIN fighters f1 ON f1.chara_id = r.p1_chara_id
  LEFT JOIN fighters f2 ON f2.chara_id = r.p2_chara_id
),
c AS (
  SELECT count(*) FILTER (WHERE NOT known) AS unknown_version,
         count(*) FILTER (WHERE winner IS NULL OR winner NOT IN (1, 2)) AS winner_not_decisive,
         count(*) FILTER (WHERE (p1_rank IS NULL) <> (p2_rank IS NULL)) AS rank_null_one,
         count(*) FILTER (WHERE p1_rank IS NULL AND p2_rank IS NULL) AS rank_null_both,
         count(*) FILTER (WHERE p1_chara_id IS NULL OR p2_chara_id IS NULL) AS chara_null,
         count(*) FILTER (WHERE (p1_chara_id IS NOT NULL AND NOT named1) OR (p2_chara_id IS NOT NULL AND NOT named2)) AS chara_unnamed,
         count(*) FILTER (WHERE p1_chara_id = p2_chara_id) AS mirror,
         count(*) FILTER (WHERE page - battle_at >= 700 OR page - battle_at < 0) AS late_page,
         count(*) - count(DISTINCT battle_id) AS duplicate_id
  FROM t)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows FROM c
UNPIVOT (n_rows FOR "check" IN (unknown_version, winner_not_decisive, rank_null_one, rank_null_both, chara_null, chara_unnamed, mirror, late_page, duplicate_id))
