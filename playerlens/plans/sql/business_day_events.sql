-- Distinct player events with business day and hour.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT event_id, account_id, event_name, event_time, real_date AS business_day, CAST(bh AS INTEGER) AS business_hour FROM ev
