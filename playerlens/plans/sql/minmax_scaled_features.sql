-- Features (null as 0) of registrations 2023-01-01 .. 2023-02-28, each rounded to 5 places
-- and scaled to the range seen over 2022-03-01 .. 2022-06-30; 0 where that range is empty.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) AS rn
    FROM ltv_cohorts
), feat AS (
    SELECT * EXCLUDE (rn, register_date, channel, first_player, country,
                      revenue_60, revenue_90, revenue_120, revenue_180, updated_at)
    FROM ranked WHERE rn = 1
), long AS (
    SELECT * FROM feat
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (account_id, register_date_utc8))))
), ranges AS (
    SELECT feature, MIN(COALESCE(CAST(x AS DOUBLE), 0)) AS lo, MAX(COALESCE(CAST(x AS DOUBLE), 0)) AS hi
    FROM long
    WHERE register_date_utc8 BETWEEN DATE '2022-03-01' AND DATE '2022-06-30'
    GROUP BY feature
)
SELECT l.account_id, l.feature,
       CASE WHEN r.hi = r.lo THEN 0.0
            ELSE (ROUND(COALESCE(CAST(l.x AS DOUBLE), 0), 5) - r.lo) / (r.hi - r.lo) END AS value
FROM long l
JOIN ranges r USING (feature)
WHERE l.register_date_utc8 BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'
