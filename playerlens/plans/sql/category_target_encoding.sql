-- Encoders fitted on registrations 2022-03-01 .. 2022-06-30 (current version per account):
-- mean revenue_180 per exact channel and first_player value, smoothed mean per country.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
), train AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND register_date_utc8 BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'
), prior AS (
    SELECT AVG(revenue_180) AS p FROM train
), stacked AS (
    SELECT 'channel' AS col, CAST(channel AS VARCHAR) AS category, revenue_180 AS y FROM train
    UNION ALL SELECT 'first_player', CAST(first_player AS VARCHAR), revenue_180 FROM train
    UNION ALL SELECT 'country', CAST(country AS VARCHAR), revenue_180 FROM train
)
SELECT col AS "column", category, COUNT(*) AS n,
       ROUND(CASE WHEN col = 'country' THEN (SUM(y) + 10 * p) / (COUNT(*) + 10) ELSE AVG(y) END, 5) AS encoded,
       ROUND(p, 5) AS prior
FROM stacked, prior
GROUP BY col, category, p
