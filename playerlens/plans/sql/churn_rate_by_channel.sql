-- Churn share of eligible players per date and Apple flag.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
online AS (
  SELECT account_id, real_date, sum(least(online_time / 60.0, 180.0)) AS online_time
  FROM ev WHERE event_name = 'logout' AND online_time >= 0 GROUP BY account_id, real_date
),
dates AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-04-01', DATE '2024-06-25', INTERVAL 1 DAY) t(d)
),
cand AS (
  SELECT DISTINCT o.account_id, d.date FROM online o
  JOIN dates d ON o.real_date BETWEEN d.date - 21 AND d.date - 1
),
latest AS (
  SELECT account_id, register_time, create_role_time, initial_channel, country, first_player,
         CAST(coalesce(create_role_time, register_time) - INTERVAL 8 HOUR AS DATE) AS create_date,
         CASE WHEN initial_channel = 'apple' THEN 1 ELSE 0 END AS apple_flag
  FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
),
elig AS (
  SELECT c.account_id, c.date, CAST(coalesce(CASE WHEN c.date - l.create_date >= 0 THEN c.date - l.create_date END, 0) AS INTEGER) AS create_days,
         coalesce(l.apple_flag, 0) AS apple_flag
  FROM cand c LEFT JOIN latest l ON l.account_id = c.account_id
  WHERE EXISTS (SELECT 1 FROM online o WHERE o.account_id = c.account_id AND o.real_date = c.date - 1 AND o.online_time > 0)
)
SELECT e.date, CAST(e.apple_flag AS INTEGER) AS apple_flag, count(*) AS players,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM online o WHERE o.account_id = e.account_id
                                          AND o.real_date BETWEEN e.date + 1 AND e.date + 5)) AS churned,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM online o WHERE o.account_id = e.account_id
                                          AND o.real_date BETWEEN e.date + 1 AND e.date + 5)) / count(*) AS churn_rate
FROM elig e WHERE e.create_days >= 14 GROUP BY e.date, e.apple_flag
