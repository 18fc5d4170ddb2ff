-- Matches per unordered region pair.
SELECT region_lo, region_hi, coalesce(region_lo <> region_hi, FALSE) AS "cross", count(*) AS n_games
FROM (
  SELECT CASE WHEN p1_region_id IS NOT NULL AND p2_region_id IS NOT NULL THEN least(p1_region_id, p2_region_id) END AS region_lo,
         CASE WHEN p1_region_id IS NOT NULL AND p2_region_id IS NOT NULL THEN greatest(p1_region_id, p2_region_id)
              ELSE coalesce(p1_region_id, p2_region_id) END AS region_hi
  FROM replays)
GROUP BY ALL
