-- The store rows as a multiset, with the widened types.
SELECT battle_at, battle_id, battle_type, game_version, stage_id, winner, p1_area_id, p1_chara_id, p1_lang, p1_name, p1_polaris_id, p1_power, p1_rank, p1_rating_before, p1_rating_change, p1_region_id, p1_rounds, p1_user_id, p2_area_id, p2_chara_id, p2_lang, p2_name, p2_polaris_id, p2_power, p2_rank, p2_rating_before, p2_rating_change, p2_region_id, p2_rounds, p2_user_id, page FROM replays
