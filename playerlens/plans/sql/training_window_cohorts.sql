-- Accounts (current version) of the training window of a run on 2023-01-12: prediction
-- month 2023-01, registrations 2022-03-01 .. 2022-06-30.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
)
SELECT account_id, register_date_utc8, CAST(202301 AS BIGINT) AS pred_month
FROM ranked
WHERE rn = 1 AND register_date_utc8 BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'
