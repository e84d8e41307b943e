-- Age of each player on each snapshot date since its role-creation business day.
WITH latest AS (
  SELECT account_id, register_time, create_role_time, initial_channel, country, first_player,
         CAST(coalesce(create_role_time, register_time) - INTERVAL 8 HOUR AS DATE) AS create_date,
         CASE WHEN initial_channel = 'apple' THEN 1 ELSE 0 END AS apple_flag
  FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
),
dates AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-04-01', DATE '2024-06-25', INTERVAL 1 DAY) t(d)
)
SELECT l.account_id, d.date, CAST(d.date - l.create_date AS INTEGER) AS create_days
FROM latest l JOIN dates d ON d.date >= l.create_date
