-- Weekly registration cohorts of the current forecasts whose 180 days end by 2024-06-30:
-- forecast total against payments (distinct event_id, business day within the first 180 days).
WITH ranked AS (
    SELECT account_id, register_date, pred_revenue,
           row_number() OVER (PARTITION BY account_id ORDER BY scored_at DESC) AS rn
    FROM revenue_forecasts
), acct AS (
    SELECT account_id, register_date, pred_revenue
    FROM ranked
    WHERE rn = 1 AND register_date + 179 <= DATE '2024-06-30'
), pay AS (
    SELECT DISTINCT ON (event_id) event_id, account_id,
           CAST(event_time - INTERVAL 8 HOUR AS DATE) AS day, amount
    FROM game_events
    WHERE event_name = 'payment'
), paid AS (
    SELECT a.account_id, SUM(p.amount) AS paid
    FROM acct a
    JOIN pay p ON p.account_id = a.account_id
              AND p.day BETWEEN a.register_date AND a.register_date + 179
    GROUP BY a.account_id
)
SELECT CAST(date_trunc('week', a.register_date) AS DATE) AS week_start,
       COUNT(*) AS accounts,
       SUM(a.pred_revenue) AS pred_total,
       SUM(COALESCE(p.paid, 0)) AS true_total,
       CASE WHEN SUM(COALESCE(p.paid, 0)) = 0 THEN NULL
            ELSE 100 * ABS(SUM(a.pred_revenue) - SUM(COALESCE(p.paid, 0))) / SUM(COALESCE(p.paid, 0)) END AS ape
FROM acct a
LEFT JOIN paid p USING (account_id)
GROUP BY 1
