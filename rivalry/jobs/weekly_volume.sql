-- All stored matches per calendar year and ISO week.
SELECT CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week, count(*) AS n_games
FROM (SELECT DATE '1970-01-01' + CAST(floor(battle_at / 86400) AS INTEGER) AS d FROM replays)
GROUP BY ALL ORDER BY year, week
