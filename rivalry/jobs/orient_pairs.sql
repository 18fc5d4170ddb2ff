-- Each decisive high-level match from both sides.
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
)
SELECT battle_id, significant_version, win_id AS chara_id, lose_id AS chara_id_opp, TRUE AS won FROM decided
UNION ALL
SELECT battle_id, significant_version, lose_id, win_id, FALSE FROM decided
