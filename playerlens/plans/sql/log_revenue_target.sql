-- revenue_180 and ln(revenue_180 + 1) of the training window 2022-03-01 .. 2022-06-30.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
)
SELECT account_id, revenue_180 AS y,
       CASE WHEN revenue_180 + 1 > 0 THEN LN(revenue_180 + 1) END AS log_y
FROM ranked
WHERE rn = 1 AND register_date_utc8 BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'
