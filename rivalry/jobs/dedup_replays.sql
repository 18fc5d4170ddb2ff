-- One row per match id: the copy on the smallest page, with the copy count.
SELECT battle_id, battle_at, page, n_copies, winner, p1_chara_id, p2_chara_id, game_version FROM (
  SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, battle_at NULLS FIRST, battle_type NULLS FIRST, game_version NULLS FIRST, stage_id NULLS FIRST, winner NULLS FIRST, p1_area_id NULLS FIRST, p1_chara_id NULLS FIRST, p1_lang NULLS FIRST, p1_name NULLS FIRST, p1_polaris_id NULLS FIRST, p1_power NULLS FIRST, p1_rank NULLS FIRST, p1_rating_before NULLS FIRST, p1_rating_change NULLS FIRST, p1_region_id NULLS FIRST, p1_rounds NULLS FIRST, p1_user_id NULLS FIRST, p2_area_id NULLS FIRST, p2_chara_id NULLS FIRST, p2_lang NULLS FIRST, p2_name NULLS FIRST, p2_polaris_id NULLS FIRST, p2_power NULLS FIRST, p2_rank NULLS FIRST, p2_rating_before NULLS FIRST, p2_rating_change NULLS FIRST, p2_region_id NULLS FIRST, p2_rounds NULLS FIRST, p2_user_id NULLS FIRST) AS rn, count(*) OVER (PARTITION BY battle_id) AS n_copies
  FROM replays) WHERE rn = 1
