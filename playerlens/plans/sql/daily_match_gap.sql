-- Seconds between consecutive distinct starts, summed per day and mode.
WITH ev AS (
  SELECT account_id, event_time, event_name, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         CASE WHEN event_name IN ('game_ranked_start', 'game_ranked_end') THEN 'ranked' ELSE 'unranked' END AS mode
  FROM game_events
  WHERE account_id IS NOT NULL
    AND event_name IN ('game_ranked_start', 'game_unranked_start', 'game_ranked_end', 'game_unranked_end')
),
s AS (SELECT DISTINCT account_id, real_date, mode, event_time AS t FROM ev WHERE event_name LIKE '%_start'),
e AS (SELECT account_id, real_date, mode, event_time AS t FROM ev WHERE event_name LIKE '%_end'),
g AS (
  SELECT a.account_id, a.real_date, a.mode,
         CAST(floor((epoch_us(min(b.t)) - epoch_us(a.t)) / 1000000) AS BIGINT) AS seconds
  FROM s a JOIN s b ON a.account_id = b.account_id AND a.real_date = b.real_date AND a.mode = b.mode AND b.t > a.t
  GROUP BY a.account_id, a.real_date, a.mode, a.t
)
SELECT account_id, real_date,
       sum(CASE WHEN mode = 'ranked' THEN seconds END) AS game_ranked_next_time,
       sum(CASE WHEN mode = 'unranked' THEN seconds END) AS game_unranked_next_time
FROM g GROUP BY account_id, real_date
