-- Decisive qualified matches per era, seat-1 character, seat-2 character and winning seat.
WITH eras AS (
  SELECT game_version, significant_rank,
         CAST((max(CASE WHEN significant_balance_update AND release_date IS NOT NULL THEN {'day': release_date, 'version': game_version} END)
           OVER (ORDER BY release_date NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).version AS VARCHAR)
           AS significant_version
  FROM releases
)
SELECT e.significant_version, r.p1_chara_id, r.p2_chara_id, r.winner, count(*) AS n
FROM replays r JOIN eras e ON r.game_version = e.game_version
WHERE greatest(r.p1_rank, r.p2_rank) >= e.significant_rank AND r.winner IN (1, 2)
GROUP BY ALL
