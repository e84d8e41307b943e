-- Online minutes per player and business day: valid logouts, each session capped at 180.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT account_id, real_date, sum(least(online_time / 60.0, 180.0)) AS online_time
FROM ev WHERE event_name = 'logout' AND online_time >= 0
GROUP BY account_id, real_date
