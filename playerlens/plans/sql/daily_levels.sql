-- Highest level and training level at logout.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT account_id, real_date, max(level) AS level, max(level_training) AS level_training
FROM ev WHERE event_name = 'logout' GROUP BY account_id, real_date
