-- Diamonds spent per day, positive amounts only.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT account_id, real_date, sum(diamond_consume_amount) AS diamond_consume
FROM ev WHERE event_name = 'diamond_consume' AND diamond_consume_amount > 0
GROUP BY account_id, real_date
