-- Finished matches per mode, counted from distinct end events.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT account_id, real_date,
       sum(CASE WHEN event_name = 'game_ranked_end' THEN 1 END) AS game_ranked_counts,
       sum(CASE WHEN event_name = 'game_unranked_end' THEN 1 END) AS game_unranked_counts
FROM ev WHERE event_name IN ('game_ranked_end', 'game_unranked_end')
GROUP BY account_id, real_date
