-- Matchup scores over the store plus every record of good feed pages.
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
),
all_matches AS (
  SELECT battle_at, battle_id, battle_type, game_version, stage_id, winner, p1_area_id, p1_chara_id, p1_lang, p1_name, p1_polaris_id, p1_power, p1_rank, p1_rating_before, p1_rating_change, p1_region_id, p1_rounds, p1_user_id, p2_area_id, p2_chara_id, p2_lang, p2_name, p2_polaris_id, p2_power, p2_rank, p2_rating_before, p2_rating_change, p2_region_id, p2_rounds, p2_user_id, page FROM replays
  UNION ALL
  SELECT battle_at, battle_id, battle_type, game_version, stage_id, winner, p1_area_id, p1_chara_id, p1_lang, p1_name, p1_polaris_id, p1_power, p1_rank, p1_rating_before, p1_rating_change, p1_region_id, p1_rounds, p1_user_id, p2_area_id, p2_chara_id, p2_lang, p2_name, p2_polaris_id, p2_power, p2_rank, p2_rating_before, p2_rating_change, p2_region_id, p2_rounds, p2_user_id, cursor FROM records
),
eras AS (
  SELECT game_version, significant_rank,
         CAST((max(CASE WHEN significant_balance_update AND release_date IS NOT NULL THEN {'day': release_date, 'version': game_version} END)
           OVER (ORDER BY release_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).version AS VARCHAR)
           AS significant_version
  FROM releases
),
qualified AS (
  SELECT r.winner, r.p1_chara_id, r.p2_chara_id, e.significant_version
  FROM all_matches r JOIN eras e ON r.game_version = e.game_version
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
