-- Online minutes of each of the 21 lookback days.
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
)
SELECT c.account_id, c.date,
       max(CASE WHEN o.real_date = c.date - 21 THEN o.online_time END) AS online_time_1,
       max(CASE WHEN o.real_date = c.date - 20 THEN o.online_time END) AS online_time_2,
       max(CASE WHEN o.real_date = c.date - 19 THEN o.online_time END) AS online_time_3,
       max(CASE WHEN o.real_date = c.date - 18 THEN o.online_time END) AS online_time_4,
       max(CASE WHEN o.real_date = c.date - 17 THEN o.online_time END) AS online_time_5,
       max(CASE WHEN o.real_date = c.date - 16 THEN o.online_time END) AS online_time_6,
       max(CASE WHEN o.real_date = c.date - 15 THEN o.online_time END) AS online_time_7,
       max(CASE WHEN o.real_date = c.date - 14 THEN o.online_time END) AS online_time_8,
       max(CASE WHEN o.real_date = c.date - 13 THEN o.online_time END) AS online_time_9,
       max(CASE WHEN o.real_date = c.date - 12 THEN o.online_time END) AS online_time_10,
       max(CASE WHEN o.real_date = c.date - 11 THEN o.online_time END) AS online_time_11,
       max(CASE WHEN o.real_date = c.date - 10 THEN o.online_time END) AS online_time_12,
       max(CASE WHEN o.real_date = c.date - 9 THEN o.online_time END) AS online_time_13,
       max(CASE WHEN o.real_date = c.date - 8 THEN o.online_time END) AS online_time_14,
       max(CASE WHEN o.real_date = c.date - 7 THEN o.online_time END) AS online_time_15,
       max(CASE WHEN o.real_date = c.date - 6 THEN o.online_time END) AS online_time_16,
       max(CASE WHEN o.real_date = c.date - 5 THEN o.online_time END) AS online_time_17,
       max(CASE WHEN o.real_date = c.date - 4 THEN o.online_time END) AS online_time_18,
       max(CASE WHEN o.real_date = c.date - 3 THEN o.online_time END) AS online_time_19,
       max(CASE WHEN o.real_date = c.date - 2 THEN o.online_time END) AS online_time_20,
       max(CASE WHEN o.real_date = c.date - 1 THEN o.online_time END) AS online_time_21
FROM cand c JOIN online o ON o.account_id = c.account_id AND o.real_date BETWEEN c.date - 21 AND c.date - 1
GROUP BY c.account_id, c.date
