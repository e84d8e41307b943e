-- Valid logouts as capped minutes.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT event_id, account_id, real_date AS business_day, least(online_time / 60.0, 180.0) AS minutes
FROM ev WHERE event_name = 'logout' AND online_time >= 0
