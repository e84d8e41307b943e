-- Registrations 2023-01-01 .. 2023-02-28 encoded with the encoders fitted on
-- 2022-03-01 .. 2022-06-30; a value not seen in training gets the rounded prior.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
), cur AS (
    SELECT * FROM ranked WHERE rn = 1
), train AS (
    SELECT * FROM cur WHERE register_date_utc8 BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'
), prior AS (
    SELECT AVG(revenue_180) AS p_raw, ROUND(AVG(revenue_180), 5) AS p FROM train
), ch AS (
    SELECT channel AS k, ROUND(AVG(revenue_180), 5) AS v FROM train GROUP BY channel
), fp AS (
    SELECT first_player AS k, ROUND(AVG(revenue_180), 5) AS v FROM train GROUP BY first_player
), co AS (
    SELECT country AS k, ROUND((SUM(revenue_180) + 10 * MAX(prior.p_raw)) / (COUNT(*) + 10), 5) AS v
    FROM train, prior GROUP BY country
), score AS (
    SELECT * FROM cur WHERE register_date_utc8 BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'
)
SELECT s.account_id,
       COALESCE(ch.v, prior.p) AS channel_enc,
       COALESCE(fp.v, prior.p) AS first_player_enc,
       COALESCE(co.v, prior.p) AS country_enc
FROM score s
CROSS JOIN prior
LEFT JOIN ch ON s.channel IS NOT DISTINCT FROM ch.k
LEFT JOIN fp ON s.first_player IS NOT DISTINCT FROM fp.k
LEFT JOIN co ON s.country IS NOT DISTINCT FROM co.k
