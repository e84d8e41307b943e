-- Latest profile of players registered in the range.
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
wk AS (SELECT * FROM ce WHERE d BETWEEN 1 AND 7)
SELECT * FROM cohort
