-- Ten-fold error of the ratio baseline on 2022-03-01 .. 2022-06-30; fold = (rank of
-- account_id in text order - 1) mod 10; each fold's ratio comes from the other nine.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
), train AS (
    SELECT * FROM ranked
    WHERE rn = 1 AND register_date_utc8 BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'
), f AS (
    SELECT account_id, revenue_180 AS y, COALESCE(pay_amount_7days, 0) AS x,
           CAST((row_number() OVER (ORDER BY account_id) - 1) % 10 AS INTEGER) AS fold
    FROM train
), tot AS (
    SELECT SUM(y) AS sy, SUM(x) AS sx FROM f
), per AS (
    SELECT fold, SUM(y) AS fy, SUM(x) AS fx FROM f GROUP BY fold
), r AS (
    SELECT p.fold, CASE WHEN t.sx - p.fx = 0 THEN NULL ELSE (t.sy - p.fy) / (t.sx - p.fx) END AS ratio
    FROM per p, tot t
)
SELECT f.fold, COUNT(*) AS accounts, r.ratio, SUM(f.y) AS true_total, SUM(r.ratio * f.x) AS pred_total,
       CASE WHEN SUM(f.y) = 0 THEN NULL
            ELSE ROUND(100 * ABS(SUM(r.ratio * f.x) - SUM(f.y)) / SUM(f.y), 4) END AS mape,
       SQRT(AVG((r.ratio * f.x - f.y) * (r.ratio * f.x - f.y))) AS rmse,
       ABS(AVG(r.ratio * f.x) - AVG(f.y)) AS mean_error
FROM f
JOIN r USING (fold)
GROUP BY f.fold, r.ratio
