-- Rows per number of pages between match time and storing page.
SELECT CAST(floor((page - battle_at) / 700) AS BIGINT) AS lag_pages, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share
FROM replays GROUP BY ALL
