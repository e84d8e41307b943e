-- First-week matches, overall and against human opponents.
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
b AS (
  SELECT account_id, count(*) AS n, count(*) FILTER (WHERE game_result = '勝利') AS wins,
         avg(power_diff) AS pd, avg(ping) AS ping, max(rank_class) AS rk,
         count(*) FILTER (WHERE vs_human) AS hn,
         count(*) FILTER (WHERE vs_human AND game_result = '勝利') AS hw,
         avg(power_diff) FILTER (WHERE vs_human) AS hpd
  FROM wk WHERE event_name IN ('game_ranked_end', 'game_unranked_end') GROUP BY account_id
)
SELECT c.account_id, coalesce(n, 0) AS battle, coalesce(wins / n, 0.0) AS battle_win_ratio,
       coalesce(pd, 0.0) AS battle_power_diff, coalesce(ping, 0.0) AS battle_ping,
       coalesce(rk, 0) AS battle_rank_class, CASE WHEN hn > 0 THEN 1 ELSE 0 END AS battle_real,
       coalesce(hn, 0) AS battle_real_count, coalesce(CASE WHEN hn > 0 THEN hw / hn END, 0.0) AS battle_real_win_ratio,
       coalesce(hpd, 0.0) AS battle_real_power_diff
FROM cohort c LEFT JOIN b USING (account_id)
