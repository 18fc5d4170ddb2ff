-- Typed records of every status-200 page whose body is a JSON array.
WITH classified AS (
  SELECT *, CASE WHEN status IS NULL OR status <> 200 THEN 'status'
                 WHEN NOT json_valid(body) THEN 'invalid_json'
                 WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM feed_pages
),
elements AS (
  SELECT fetch_id, cursor, fetched_at, unnest(from_json(body, '["JSON"]')) AS el FROM classified WHERE reason IS NULL
),
records AS (
  SELECT fetch_id, cursor, fetched_at,
    TRY_CAST(json_extract_string(el, '$.battle_at') AS BIGINT) AS battle_at,
    json_extract_string(el, '$.battle_id') AS battle_id,
    TRY_CAST(json_extract_string(el, '$.battle_type') AS INTEGER) AS battle_type,
    TRY_CAST(json_extract_string(el, '$.game_version') AS BIGINT) AS game_version,
    TRY_CAST(json_extract_string(el, '$.stage_id') AS BIGINT) AS stage_id,
    TRY_CAST(json_extract_string(el, '$.winner') AS INTEGER) AS winner,
    TRY_CAST(json_extract_string(el, '$.p1_area_id') AS INTEGER) AS p1_area_id,
    TRY_CAST(json_extract_string(el, '$.p1_chara_id') AS INTEGER) AS p1_chara_id,
    json_extract_string(el, '$.p1_lang') AS p1_lang,
    json_extract_string(el, '$.p1_name') AS p1_name,
    json_extract_string(el, '$.p1_polaris_id') AS p1_polaris_id,
    TRY_CAST(json_extract_string(el, '$.p1_power') AS BIGINT) AS p1_power,
    TRY_CAST(json_extract_string(el, '$.p1_rank') AS BIGINT) AS p1_rank,
    TRY_CAST(json_extract_string(el, '$.p1_rating_before') AS BIGINT) AS p1_rating_before,
    TRY_CAST(json_extract_string(el, '$.p1_rating_change') AS BIGINT) AS p1_rating_change,
    TRY_CAST(json_extract_string(el, '$.p1_region_id') AS INTEGER) AS p1_region_id,
    TRY_CAST(json_extract_string(el, '$.p1_rounds') AS INTEGER) AS p1_rounds,
    TRY_CAST(json_extract_string(el, '$.p1_user_id') AS BIGINT) AS p1_user_id,
    TRY_CAST(json_extract_string(el, '$.p2_area_id') AS INTEGER) AS p2_area_id,
    TRY_CAST(json_extract_string(el, '$.p2_chara_id') AS INTEGER) AS p2_chara_id,
    json_extract_string(el, '$.p2_lang') AS p2_lang,
    json_extract_string(el, '$.p2_name') AS p2_name,
    json_extract_string(el, '$.p2_polaris_id') AS p2_polaris_id,
    TRY_CAST(json_extract_string(el, '$.p2_power') AS BIGINT) AS p2_power,
    TRY_CAST(json_extract_string(el, '$.p2_rank') AS BIGINT) AS p2_rank,
    TRY_CAST(json_extract_string(el, '$.p2_rating_before') AS BIGINT) AS p2_rating_before,
    TRY_CAST(json_extract_string(el, '$.p2_rating_change') AS BIGINT) AS p2_rating_change,
    TRY_CAST(json_extract_string(el, '$.p2_region_id') AS INTEGER) AS p2_region_id,
    TRY_CAST(json_extract_string(el, '$.p2_rounds') AS INTEGER) AS p2_rounds,
    TRY_CAST(json_extract_string(el, '$.p2_user_id') AS BIGINT) AS p2_user_id
  FROM elements WHERE json_type(el) = 'OBJECT'
)
SELECT fetch_id, cursor, battle_at, battle_id, battle_type, game_version, stage_id, winner, p1_area_id, p1_chara_id, p1_lang, p1_name, p1_polaris_id, p1_power, p1_rank, p1_rating_before, p1_rating_change, p1_region_id, p1_rounds, p1_user_id, p2_area_id, p2_chara_id, p2_lang, p2_name, p2_polaris_id, p2_power, p2_rank, p2_rating_before, p2_rating_change, p2_region_id, p2_rounds, p2_user_id FROM records
