-- Results per player and character.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, battle_at NULLS FIRST, winner NULLS FIRST, p1_user_id NULLS FIRST, p1_chara_id NULLS FIRST, p1_rank NULLS FIRST, p1_name NULLS FIRST, p1_polaris_id NULLS FIRST, p1_rating_before NULLS FIRST, p1_rating_change NULLS FIRST, p2_user_id NULLS FIRST, p2_chara_id NULLS FIRST, p2_rank NULLS FIRST, p2_name NULLS FIRST, p2_polaris_id NULLS FIRST, p2_rating_before NULLS FIRST, p2_rating_change NULLS FIRST) AS rn FROM replays) WHERE rn = 1
), seat_rows AS (
  SELECT battle_id, battle_at, winner, 1 AS seat, p1_user_id AS user_id, p1_chara_id AS chara_id, p1_rank AS rank,
         p1_name AS name, p1_polaris_id AS polaris_id, p1_rating_before AS rating_before, p1_rating_change AS rating_change FROM dd
  UNION ALL
  SELECT battle_id, battle_at, winner, 2, p2_user_id, p2_chara_id, p2_rank, p2_name, p2_polaris_id, p2_rating_before, p2_rating_change FROM dd
),
app AS (
  SELECT *, coalesce(winner = seat, FALSE) AS won, coalesce(winner IN (1, 2) AND winner <> seat, FALSE) AS lost
  FROM seat_rows WHERE user_id IS NOT NULL
)
SELECT user_id, chara_id, count(*) AS n_games, count(*) FILTER (WHERE won) AS n_wins, count(*) FILTER (WHERE lost) AS n_losses,
       CASE WHEN count(*) FILTER (WHERE won OR lost) > 0
            THEN count(*) FILTER (WHERE won) / count(*) FILTER (WHERE won OR lost) * 100 - 50 END AS winrate,
       max(battle_at) AS last_played
FROM app GROUP BY ALL
