-- Distinct players with a valid logout in the business-day range.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT DISTINCT account_id FROM ev
WHERE event_name = 'logout' AND online_time >= 0 AND real_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
