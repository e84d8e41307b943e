-- Highest rewarded-ad counter over successful rewarded ads.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT account_id, real_date, max(iaa_daily_count) AS iaa_daily_count
FROM ev WHERE event_name = 'iaa_end' AND iaa_result = '成功' AND iaa_type = 'reward'
GROUP BY account_id, real_date
