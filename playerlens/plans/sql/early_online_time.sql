-- Online minutes on each of the first seven days, 0 on days without a valid logout.
WITH latest AS (
  SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
),
cohort AS (
  SELECT account_id, CAST(register_time - INTERVAL 8 HOUR AS DATE) AS register_date FROM latest
  WHERE CAST(register_time - INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
),
ev AS (
  SELECT * FROM game_events WHERE account_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
online AS (
  SELECT account_id, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         sum(least(online_time / 60.0, 180.0)) AS minutes
  FROM ev WHERE event_name = 'logout' AND online_time >= 0 GROUP BY 1, 2
)
SELECT c.account_id,
       coalesce(max(CASE WHEN o.real_date = c.register_date THEN o.minutes END), 0.0) AS online_time_day1,
       coalesce(max(CASE WHEN o.real_date = c.register_date + 1 THEN o.minutes END), 0.0) AS online_time_day2,
       coalesce(max(CASE WHEN o.real_date = c.register_date + 2 THEN o.minutes END), 0.0) AS online_time_day3,
       coalesce(max(CASE WHEN o.real_date = c.register_date + 3 THEN o.minutes END), 0.0) AS online_time_day4,
       coalesce(max(CASE WHEN o.real_date = c.register_date + 4 THEN o.minutes END), 0.0) AS online_time_day5,
       coalesce(max(CASE WHEN o.real_date = c.register_date + 5 THEN o.minutes END), 0.0) AS online_time_day6,
       coalesce(max(CASE WHEN o.real_date = c.register_date + 6 THEN o.minutes END), 0.0) AS online_time_day7
FROM cohort c LEFT JOIN online o ON o.account_id = c.account_id
GROUP BY c.account_id
