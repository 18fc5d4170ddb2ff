-- Median matches and days from one promotion of a player to the next, per rank tier.
WITH matches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY battle_id ORDER BY page, battle_at NULLS FIRST, p1_user_id NULLS FIRST, p1_rank NULLS FIRST, p2_user_id NULLS FIRST, p2_rank NULLS FIRST) AS rn
    FROM replays) WHERE rn = 1
),
seats AS (
  SELECT battle_at, battle_id, 1 AS seat, p1_user_id AS user_id, p1_rank AS rank_id FROM matches
  UNION ALL SELECT battle_at, battle_id, 2, p2_user_id, p2_rank FROM matches
),
placed AS (
  SELECT *, row_number() OVER w AS place,
         max(rank_id) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM seats WHERE user_id IS NOT NULL AND rank_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY battle_at, battle_id, seat)
),
steps AS (
  SELECT rank_id, lead(place) OVER w - place AS games, (lead(battle_at) OVER w - battle_at) / 86400 AS days
  FROM placed WHERE rank_id > high WINDOW w AS (PARTITION BY user_id ORDER BY place)
)
SELECT rank_id, rank_name, n_reached, n_climbed, median_games, median_days
FROM (SELECT rank_id, count(*) AS n_reached, count(games) AS n_climbed, median(games) AS median_games, median(days) AS median_days
      FROM steps GROUP BY rank_id)
LEFT JOIN tiers USING (rank_id)
