-- Latest profile row per exact account id.
WITH latest AS (
  SELECT account_id, register_time, create_role_time, initial_channel, country, first_player,
         CAST(coalesce(create_role_time, register_time) - INTERVAL 8 HOUR AS DATE) AS create_date,
         CASE WHEN initial_channel = 'apple' THEN 1 ELSE 0 END AS apple_flag
  FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
)
SELECT * FROM latest
