-- Accounts (current version) registered in the Monday-to-Sunday weeks of the Mondays
-- 2023-01-02 .. 2023-02-27, with the training window of each week's month.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), weeks AS (
    SELECT CAST(w AS DATE) AS week_start, CAST(date_trunc('month', CAST(w AS DATE)) AS DATE) AS m
    FROM generate_series(TIMESTAMP '2023-01-02', TIMESTAMP '2023-02-27', INTERVAL 7 DAY) AS t(w)
)
SELECT c.account_id, c.register_date, w.week_start,
       CAST(w.m - INTERVAL 10 MONTH AS DATE) AS train_start,
       CAST(w.m - INTERVAL 6 MONTH AS DATE) - 1 AS train_end
FROM weeks w
JOIN cur c ON c.register_date BETWEEN w.week_start AND w.week_start + 6
