-- Each player's wins against each opposing character, and what everyone's rates with the same characters give.
WITH matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, winner NULLS FIRST, p1_user_id NULLS FIRST, p1_chara_id NULLS FIRST, p2_user_id NULLS FIRST, p2_chara_id NULLS FIRST) AS rn
    FROM replays) WHERE rn = 1
),
seats AS (
  SELECT p1_user_id AS user_id, p1_chara_id AS a, p2_chara_id AS b, winner = 1 AS won FROM matches WHERE winner IN (1, 2)
  UNION ALL SELECT p2_user_id, p2_chara_id, p1_chara_id, winner = 2 FROM matches WHERE winner IN (1, 2)
),
rated AS (
  SELECT *, avg(CAST(won AS INTEGER)) OVER (PARTITION BY a, b) AS p FROM seats WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT user_id, b AS chara_id_opp, count(*) AS n_games, count(*) FILTER (won) AS n_wins, sum(p) AS expected_wins
FROM rated WHERE user_id IS NOT NULL GROUP BY ALL
