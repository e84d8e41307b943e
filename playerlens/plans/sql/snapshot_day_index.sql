-- Online days joined to each snapshot date whose lookback holds them.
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
)
SELECT o.account_id, d.date, o.real_date, CAST(22 - (d.date - o.real_date) AS INTEGER) AS idx,
       CAST(ceil((22 - (d.date - o.real_date)) / 7.0) AS INTEGER) AS week, o.online_time
FROM online o JOIN dates d ON o.real_date BETWEEN d.date - 21 AND d.date - 1
