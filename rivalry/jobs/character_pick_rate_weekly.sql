-- Each character's share of a week's seats.
WITH seat_rows AS (
  SELECT battle_at, winner, 1 AS seat, p1_chara_id AS chara_id, p1_rank AS rank, p1_user_id AS user_id FROM replays
  UNION ALL
  SELECT battle_at, winner, 2, p2_chara_id, p2_rank, p2_user_id FROM replays
),
g AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week, chara_id, count(*) AS n_seats
      FROM (SELECT DATE '1970-01-01' + CAST(floor(battle_at / 86400) AS INTEGER) AS d, chara_id FROM seat_rows)
      GROUP BY ALL)
SELECT year, week, chara_id, n_seats, n_seats / sum(n_seats) OVER (PARTITION BY year, week) AS share FROM g
