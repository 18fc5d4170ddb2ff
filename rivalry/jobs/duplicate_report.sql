-- Match ids stored more than once.
SELECT battle_id, count(*) AS n_rows, count(DISTINCT page) AS n_pages, min(page) AS first_page, max(page) AS last_page,
       count(DISTINCT (battle_at, battle_type, game_version, stage_id, winner,
         p1_area_id, p1_chara_id, p1_lang, p1_name, p1_polaris_id, p1_power, p1_rank, p1_rating_before, p1_rating_change, p1_region_id, p1_rounds, p1_user_id,
         p2_area_id, p2_chara_id, p2_lang, p2_name, p2_polaris_id, p2_power, p2_rank, p2_rating_before, p2_rating_change, p2_region_id, p2_rounds, p2_user_id)) = 1 AS identical
FROM replays GROUP BY battle_id HAVING count(*) > 1
