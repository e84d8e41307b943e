-- Current forecast of each account (latest scored_at) with its tracking key:
-- ts_replace = epoch milliseconds of register_date at 14:00 UTC (22:00 UTC+8).
WITH ranked AS (
    SELECT account_id, register_date, pred_revenue,
           row_number() OVER (PARTITION BY account_id ORDER BY scored_at DESC) AS rn
    FROM revenue_forecasts
), keyed AS (
    SELECT account_id, register_date, pred_revenue AS pred,
           CAST(epoch_ms(CAST(register_date AS TIMESTAMP)) + 50400000 AS BIGINT) AS ts_replace
    FROM ranked
    WHERE rn = 1
)
SELECT account_id, register_date, pred, ts_replace,
       account_id || '_' || CAST(ts_replace AS VARCHAR) AS event_id
FROM keyed
