-- First-week positive diamond spend per listed category, exact names only.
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
SELECT c.account_id,
       CAST(coalesce(sum(CASE WHEN e.category = 'battle_pass' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_battle_pass,
       CAST(coalesce(sum(CASE WHEN e.category = 'battle_pass_exp' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_battle_pass_exp,
       CAST(coalesce(sum(CASE WHEN e.category = 'buy_player' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_buy_player,
       CAST(coalesce(sum(CASE WHEN e.category = 'clothes' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_clothes,
       CAST(coalesce(sum(CASE WHEN e.category = 'clothes_status' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_clothes_status,
       CAST(coalesce(sum(CASE WHEN e.category = 'coin' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_coin,
       CAST(coalesce(sum(CASE WHEN e.category = 'contract_player_shop' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_contract_player_shop,
       CAST(coalesce(sum(CASE WHEN e.category = 'daily_pass' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_daily_pass,
       CAST(coalesce(sum(CASE WHEN e.category = 'evolve_shop' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_evolve_shop,
       CAST(coalesce(sum(CASE WHEN e.category = 'fancy' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_fancy,
       CAST(coalesce(sum(CASE WHEN e.category = 'limit_shop' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_limit_shop,
       CAST(coalesce(sum(CASE WHEN e.category = 'monthly_card' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_monthly_card,
       CAST(coalesce(sum(CASE WHEN e.category = 'player_coin' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_player_coin,
       CAST(coalesce(sum(CASE WHEN e.category = 'player_star' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_player_star,
       CAST(coalesce(sum(CASE WHEN e.category = 'skill_slot' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_skill_slot,
       CAST(coalesce(sum(CASE WHEN e.category = 'turntable' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_turntable,
       CAST(coalesce(sum(CASE WHEN e.category = 'sticker' THEN e.diamond_consume_amount END), 0) AS BIGINT) AS diamond_sticker
FROM cohort c LEFT JOIN (SELECT * FROM wk WHERE event_name = 'diamond_consume' AND diamond_consume_amount > 0) e
  ON e.account_id = c.account_id
GROUP BY c.account_id
