-- First-week quests, talents, training level, busiest talent day and active days.
WITH latest AS (
  SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
),
cohort AS (
  SELECT account_id, CAST(register_time - INTERVAL 8 HOUR AS DATE) AS register_date,
         CAST(register_time AS DATE) AS register_date_utc8, initial_channel AS channel, country, first_player
  FROM latest
  WHERE CAST(register_time - INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
),
ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date, hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
ce AS (
  SELECT c.register_date, e.*, CAST(e.real_date - c.register_date + 1 AS INTEGER) AS d
  FROM cohort c JOIN ev e ON e.account_id = c.account_id
),
wk AS (SELECT * FROM ce WHERE d BETWEEN 1 AND 7),
t AS (
  SELECT account_id, count(*) FILTER (WHERE event_name = 'daily_quest') AS q,
         count(*) FILTER (WHERE event_name = 'development_talent') AS ta,
         max(CASE WHEN event_name = 'logout' THEN level_training END) AS lt, count(DISTINCT d) AS days
  FROM wk GROUP BY account_id
),
tm AS (
  SELECT account_id, max(n) AS tmax FROM (
    SELECT account_id, d, count(*) AS n FROM wk WHERE event_name = 'development_talent' GROUP BY account_id, d
  ) GROUP BY account_id
)
SELECT c.account_id, coalesce(q, 0) AS quest, coalesce(ta, 0) AS talent_sum, coalesce(lt, 0) AS level_training,
       coalesce(tmax, 0) AS talent_max_count, CAST(coalesce(days, 0) AS INTEGER) AS day
FROM cohort c LEFT JOIN t USING (account_id) LEFT JOIN tm USING (account_id)
