-- First-week measures of players registered in the four weeks from a change on, and in four weeks ending a week before it.
WITH latest AS (
  SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
),
cohort AS (
  SELECT account_id, CAST(register_time - INTERVAL 8 HOUR AS DATE) AS register_date FROM latest
),
players AS (
  SELECT *, register_date >= DATE '2024-01-01' AS later FROM cohort
  WHERE register_date BETWEEN DATE '2023-11-28' AND DATE '2023-12-25'
     OR register_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-28'
),
ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
own AS (
  SELECT e.*, e.real_date - p.register_date + 1 AS d FROM players p JOIN ev e USING (account_id)
  WHERE e.real_date - p.register_date BETWEEN 0 AND 6
),
sums AS (
  SELECT account_id, count(*) FILTER (event_name = 'payment' AND amount IS NOT NULL) AS n,
         sum(amount) FILTER (event_name = 'payment') AS paid,
         max(CASE WHEN event_name = 'login' AND d = 7 THEN 1 END) AS day7,
         sum(least(online_time / 60.0, 180.0)) FILTER (event_name = 'logout' AND online_time >= 0) AS minutes
  FROM own GROUP BY account_id
),
measured AS (
  SELECT later, unnest([
    {measure: 'payer_7d', x: CASE WHEN coalesce(n, 0) > 0 THEN 1.0 ELSE 0.0 END},
    {measure: 'pay_amount_7days', x: coalesce(paid, 0.0)},
    {measure: 'login_day7', x: coalesce(day7, 0)},
    {measure: 'online_minutes_7d', x: coalesce(minutes, 0.0)}], recursive := true)
  FROM players LEFT JOIN sums USING (account_id)
)
SELECT measure, count(*) FILTER (NOT later) AS before_players, count(*) FILTER (later) AS after_players,
       avg(x) FILTER (NOT later) AS before_mean, avg(x) FILTER (later) AS after_mean, after_mean - before_mean AS change,
       sqrt(var_samp(x) FILTER (NOT later) / before_players + var_samp(x) FILTER (later) / after_players) AS std_error
FROM measured GROUP BY measure
