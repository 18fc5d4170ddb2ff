-- Matches per ISO weekday and UTC hour with their share.
SELECT CAST(isodow(DATE '1970-01-01' + CAST(floor(battle_at / 86400) AS INTEGER)) AS INTEGER) AS weekday,
       CAST(floor((battle_at % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       count(*) AS n_games, count(*) / sum(count(*)) OVER () AS share
FROM replays GROUP BY ALL
