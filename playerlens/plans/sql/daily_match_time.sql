-- Paired match seconds per day and mode.
WITH ev AS (
  SELECT account_id, event_time, event_name, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         CASE WHEN event_name IN ('game_ranked_start', 'game_ranked_end') THEN 'ranked' ELSE 'unranked' END AS mode
  FROM game_events
  WHERE account_id IS NOT NULL
    AND event_name IN ('game_ranked_start', 'game_unranked_start', 'game_ranked_end', 'game_unranked_end')
),
s AS (SELECT DISTINCT account_id, real_date, mode, event_time AS t FROM ev WHERE event_name LIKE '%_start'),
e AS (SELECT account_id, real_date, mode, event_time AS t FROM ev WHERE event_name LIKE '%_end'),
d AS (
  SELECT s.account_id, s.real_date, s.mode,
         CAST(floor((epoch_us(min(e.t)) - epoch_us(s.t)) / 1000000) AS BIGINT) AS seconds
  FROM s JOIN e ON s.account_id = e.account_id AND s.real_date = e.real_date AND s.mode = e.mode AND e.t > s.t
  GROUP BY s.account_id, s.real_date, s.mode, s.t
)
SELECT account_id, real_date,
       sum(CASE WHEN mode = 'ranked' THEN seconds END) AS game_ranked_time,
       sum(CASE WHEN mode = 'unranked' THEN seconds END) AS game_unranked_time
FROM d GROUP BY account_id, real_date
