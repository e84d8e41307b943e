-- Active players and revenue so far of each weekly cohort, by day since registration.
WITH latest AS (
  SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
),
players AS (
  SELECT account_id, CAST(register_time - INTERVAL 8 HOUR AS DATE) AS register_date,
         CAST(date_trunc('week', register_time - INTERVAL 8 HOUR) AS DATE) AS week_start
  FROM latest WHERE register_time IS NOT NULL
),
ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date FROM game_events
  WHERE event_name IN ('login', 'payment') QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
own AS (
  SELECT p.week_start, p.account_id, e.event_name, e.amount, e.real_date - p.register_date + 1 AS day
  FROM players p JOIN ev e USING (account_id)
),
weeks AS (SELECT week_start, count(*) AS players FROM players GROUP BY week_start),
days AS (
  SELECT week_start, players, CAST(unnest(range(1, 181)) AS INTEGER) AS day FROM weeks
),
daily AS (
  SELECT week_start, day, count(DISTINCT account_id) FILTER (event_name = 'login') AS active,
         sum(amount) FILTER (event_name = 'payment') AS paid
  FROM own GROUP BY ALL
)
SELECT week_start, day, players, coalesce(active, 0) AS active_players, coalesce(active, 0) / players AS active_share,
       sum(coalesce(paid, 0.0)) OVER (PARTITION BY week_start ORDER BY day) AS revenue, revenue / players AS revenue_per_player
FROM days LEFT JOIN daily USING (week_start, day)
WHERE week_start + 5 + day <= DATE '2024-06-30'
