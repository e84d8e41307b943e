-- Weekly cohorts of the Mondays 2023-01-02 .. 2023-02-27 forecast as the ratio of
-- revenue_180 to pay_amount_7days over registrations of months M-10 .. M-7 (M = the
-- week's month) times the week's first-week revenue.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), weeks AS (
    SELECT CAST(w AS DATE) AS week_start
    FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2023-02-27', INTERVAL 7 DAY) AS t(w)
), weekly AS (
    SELECT w.week_start, CAST(date_trunc('month', w.week_start) AS DATE) AS m,
           COUNT(*) AS accounts, SUM(c.revenue_180) AS true_total,
           SUM(COALESCE(c.pay_amount_7days, 0)) AS x
    FROM weeks w
    JOIN cur c ON c.register_date BETWEEN w.week_start AND w.week_start + 6
    GROUP BY 1, 2
), months AS (
    SELECT DISTINCT m,
           CAST(m - INTERVAL 10 MONTH AS DATE) AS train_start,
           CAST(m - INTERVAL 6 MONTH AS DATE) - 1 AS train_end
    FROM weekly
), trained AS (
    SELECT mo.m, mo.train_start, mo.train_end,
           CASE WHEN SUM(COALESCE(c.pay_amount_7days, 0)) = 0 THEN NULL
                ELSE SUM(c.revenue_180) / SUM(COALESCE(c.pay_amount_7days, 0)) END AS ratio
    FROM months mo
    LEFT JOIN cur c ON c.register_date BETWEEN mo.train_start AND mo.train_end
    GROUP BY 1, 2, 3
)
SELECT w.week_start, t.train_start, t.train_end, t.ratio, w.accounts, w.true_total,
       w.true_total / w.accounts AS true_mean,
       t.ratio * w.x AS control_total,
       t.ratio * w.x / w.accounts AS control_mean,
       CASE WHEN w.true_total = 0 THEN NULL
            ELSE 100 * ABS(t.ratio * w.x - w.true_total) / w.true_total END AS control_ape
FROM weekly w
JOIN trained t USING (m)
