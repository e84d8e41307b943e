-- Stored revenue labels against the money paid within 60 to 180 days of registration.
WITH latest AS (
  SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_seq DESC) = 1
),
players AS (
  SELECT account_id, CAST(register_time - INTERVAL 8 HOUR AS DATE) AS register_date FROM latest
  WHERE CAST(register_time - INTERVAL 8 HOUR AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' - 179
),
ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date FROM game_events
  WHERE event_name = 'payment' QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
paid AS (
  SELECT p.account_id, p.register_date,
         coalesce(sum(amount) FILTER (real_date - register_date < 60), 0.0) AS r60,
         coalesce(sum(amount) FILTER (real_date - register_date < 90), 0.0) AS r90,
         coalesce(sum(amount) FILTER (real_date - register_date < 120), 0.0) AS r120,
         coalesce(sum(amount) FILTER (real_date - register_date < 180), 0.0) AS r180
  FROM players p LEFT JOIN ev e ON e.account_id = p.account_id AND e.real_date >= p.register_date GROUP BY ALL
),
stored AS (
  SELECT * FROM ltv_cohorts WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) = 1
)
SELECT p.account_id, p.register_date,
       CASE WHEN s.account_id IS NULL THEN 'missing'
            WHEN abs(revenue_60 - r60) < 0.005 AND abs(revenue_90 - r90) < 0.005 AND abs(revenue_120 - r120) < 0.005
             AND abs(revenue_180 - r180) < 0.005 THEN 'match' ELSE 'stale' END AS status,
       r180 AS paid_180, revenue_180 AS stored_180, updated_at AS stored_at
FROM paid p LEFT JOIN stored s USING (account_id)
UNION ALL
SELECT account_id, register_date, 'no_profile', NULL, revenue_180, updated_at FROM stored s
WHERE register_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' - 179
  AND NOT EXISTS (SELECT 1 FROM player_profiles p WHERE p.account_id = s.account_id)
