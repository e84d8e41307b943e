WITH players AS (
    SELECT account_id, register_date, CAST(date_trunc('week', register_date) AS DATE) AS week_start
    FROM (SELECT account_id, CAST(max_by(register_time, row_seq) - INTERVAL 8 HOUR AS DATE) AS register_date
          FROM player_profiles GROUP BY account_id)
), payments AS (
    SELECT DISTINCT event_id, account_id, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date, amount
    FROM game_events WHERE event_name = 'payment' AND account_id IS NOT NULL AND amount IS NOT NULL
), daily AS (
    SELECT p.account_id, week_start, date_diff('day', register_date, real_date) + 1 AS d, amount
    FROM players p JOIN payments USING (account_id)
    WHERE date_diff('day', register_date, real_date) + 1 BETWEEN 1 AND 180
), own AS (
    SELECT account_id, sum(amount) AS money FROM daily GROUP BY account_id
), current AS (
    SELECT account_id, max_by(pred_revenue, scored_at) AS pred FROM revenue_forecasts GROUP BY account_id
), weeks AS (
    SELECT week_start, count(*) AS players, count(*) * 3.0 AS cost, sum(coalesce(money, 0)) AS revenue,
           sum(coalesce(pred, money, 0)) AS forecast, week_start + 185 <= DATE '2024-06-30' AS complete
    FROM players LEFT JOIN own USING (account_id) LEFT JOIN current USING (account_id) GROUP BY week_start
), reached AS (
    SELECT week_start, d, sum(sum(amount)) OVER (PARTITION BY week_start ORDER BY d) AS money FROM daily GROUP BY week_start, d
)
SELECT week_start, players, CAST(cost AS DOUBLE) AS cost, revenue,
       CAST((SELECT min(d) FROM reached r WHERE r.week_start = w.week_start AND round(r.money * 100) >= round(w.cost * 100)) AS INTEGER)
           AS payback_day,
       complete, CASE WHEN complete THEN revenue ELSE forecast END AS expected_revenue,
       CASE WHEN complete THEN revenue ELSE forecast END / cost AS expected_return
FROM weeks w
