-- Earliest business hour from 05:00 on with a login, per player and business day.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT account_id, real_date, CAST(min(bh) AS INTEGER) AS first_hour
FROM ev WHERE event_name = 'login' AND bh >= 5
GROUP BY account_id, real_date
