-- Players of each starting week who play so many weeks later, and their share of all who started.
WITH played AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(battle_at * 1000000)) AS DATE) AS week
  FROM (SELECT p1_user_id AS user_id, battle_at FROM replays UNION ALL SELECT p2_user_id, battle_at FROM replays)
  WHERE user_id IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM played GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS n FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS n_players, count(*) / any_value(n) AS share
FROM played JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week
