-- Players by main character in consecutive eras, with nulls for those who stop or start.
WITH eras AS (
  SELECT game_version,
         (max(CASE WHEN significant_balance_update AND release_date IS NOT NULL THEN {'day': release_date, 'version': game_version} END)
           OVER (ORDER BY release_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).version AS era
  FROM releases
),
matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, game_version NULLS FIRST, p1_user_id NULLS FIRST, p1_chara_id NULLS FIRST, p2_user_id NULLS FIRST, p2_chara_id NULLS FIRST) AS rn
    FROM replays) WHERE rn = 1
),
seats AS (
  SELECT game_version, p1_user_id AS user_id, p1_chara_id AS chara FROM matches
  UNION ALL SELECT game_version, p2_user_id, p2_chara_id FROM matches
),
played AS (
  SELECT era, user_id, chara, count(*) AS n FROM seats JOIN eras USING (game_version)
  WHERE era IS NOT NULL AND user_id IS NOT NULL AND chara IS NOT NULL GROUP BY ALL
),
mains AS (SELECT era, user_id, first(chara ORDER BY n DESC, chara) AS chara FROM played GROUP BY ALL),
steps AS (
  SELECT era AS a, lead(era) OVER (ORDER BY release_date, era) AS b
  FROM (SELECT DISTINCT era FROM mains) JOIN releases ON game_version = era
),
players AS (SELECT DISTINCT a, b, user_id FROM steps JOIN mains ON era IN (a, b) WHERE b IS NOT NULL)
SELECT CAST(a AS VARCHAR) AS from_version, CAST(b AS VARCHAR) AS to_version, f.chara AS chara_from, t.chara AS chara_to, count(*) AS n_players
FROM players p
LEFT JOIN mains f ON f.era = a AND f.user_id = p.user_id
LEFT JOIN mains t ON t.era = b AND t.user_id = p.user_id
GROUP BY ALL
