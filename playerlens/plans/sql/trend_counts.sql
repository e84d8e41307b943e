-- Day-on-day rises over days 1-7; first_online compares consecutive days with a value.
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
days AS (SELECT c.account_id, CAST(k AS INTEGER) AS d FROM cohort c CROSS JOIN range(1, 8) t(k)),
dm AS (
  SELECT account_id, d,
    sum(CASE WHEN event_name = 'logout' AND online_time >= 0 THEN least(online_time / 60.0, 180.0) END) AS online,
    min(CASE WHEN event_name = 'login' AND bh >= 5 THEN bh END) AS first_hour,
    count(*) FILTER (WHERE event_name IN ('game_ranked_end', 'game_unranked_end')) AS battle,
    count(*) FILTER (WHERE event_name = 'daily_quest') AS quest,
    max(CASE WHEN event_name = 'logout' THEN level END) AS level,
    count(*) FILTER (WHERE event_name = 'iaa_end' AND iaa_result = '成功') AS iaa,
    sum(CASE WHEN event_name = 'diamond_consume' AND diamond_consume_amount > 0 THEN diamond_consume_amount END) AS diamond,
    sum(CASE WHEN event_name = 'sapphire_consume' THEN amount END) AS sapphire
  FROM wk GROUP BY account_id, d
),
series AS (
  SELECT s.account_id, s.d, coalesce(dm.online, 0) AS online_time, dm.first_hour AS first_online,
         coalesce(dm.battle, 0) AS battle, coalesce(dm.quest, 0) AS quest,
         coalesce(last_value(dm.level IGNORE NULLS) OVER (PARTITION BY s.account_id ORDER BY s.d
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS max_level,
         coalesce(dm.iaa, 0) AS iaa_click, coalesce(dm.diamond, 0) AS diamond_consume,
         coalesce(dm.sapphire, 0) AS sapphire_consume
  FROM days s LEFT JOIN dm ON dm.account_id = s.account_id AND dm.d = s.d
),
ups AS (
  SELECT account_id,
         online_time > lag(online_time) OVER (PARTITION BY account_id ORDER BY d) AS up_online_time,
         battle > lag(battle) OVER (PARTITION BY account_id ORDER BY d) AS up_battle,
         quest > lag(quest) OVER (PARTITION BY account_id ORDER BY d) AS up_quest,
         max_level > lag(max_level) OVER (PARTITION BY account_id ORDER BY d) AS up_max_level,
         iaa_click > lag(iaa_click) OVER (PARTITION BY account_id ORDER BY d) AS up_iaa_click,
         diamond_consume > lag(diamond_consume) OVER (PARTITION BY account_id ORDER BY d) AS up_diamond_consume,
         sapphire_consume > lag(sapphire_consume) OVER (PARTITION BY account_id ORDER BY d) AS up_sapphire_consume
  FROM series
),
fo AS (
  SELECT account_id, first_online > lag(first_online) OVER (PARTITION BY account_id ORDER BY d) AS up
  FROM series WHERE first_online IS NOT NULL
),
foc AS (SELECT account_id, count(*) FILTER (WHERE up) AS n FROM fo GROUP BY account_id),
uc AS (
  SELECT account_id,
       CAST(count(*) FILTER (WHERE up_online_time) AS INTEGER) AS online_time_slope_count,
       CAST(count(*) FILTER (WHERE up_battle) AS INTEGER) AS battle_slope_count,
       CAST(count(*) FILTER (WHERE up_quest) AS INTEGER) AS quest_slope_count,
       CAST(count(*) FILTER (WHERE up_max_level) AS INTEGER) AS max_level_slope_count,
       CAST(count(*) FILTER (WHERE up_iaa_click) AS INTEGER) AS iaa_click_slope_count,
       CAST(count(*) FILTER (WHERE up_diamond_consume) AS INTEGER) AS diamond_consume_slope_count,
       CAST(count(*) FILTER (WHERE up_sapphire_consume) AS INTEGER) AS sapphire_consume_slope_count
  FROM ups GROUP BY account_id
)
SELECT uc.account_id, uc.online_time_slope_count, CAST(coalesce(foc.n, 0) AS INTEGER) AS first_online_slope_count,
       uc.battle_slope_count, uc.quest_slope_count, uc.max_level_slope_count, uc.iaa_click_slope_count,
       uc.diamond_consume_slope_count, uc.sapphire_consume_slope_count
FROM uc LEFT JOIN foc USING (account_id)
