-- Load checks per business day and event name.
WITH e AS (
  SELECT event_id, event_name, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS business_day,
         count(*) AS copies, bool_or(account_id IS NULL) AS guest,
         bool_or(epoch_us(ingest_time) - epoch_us(event_time) > 86400000000::BIGINT) AS late,
         bool_or(ingest_time < event_time) AS early,
         bool_or(event_name = 'logout' AND (online_time IS NULL OR online_time < 0)) AS bad_online
  FROM game_events GROUP BY event_id, event_name, business_day
)
SELECT business_day, event_name, sum(copies)::BIGINT AS row_count, count(*) AS event_count,
       (sum(copies) - count(*))::BIGINT AS resent_rows,
       count(*) FILTER (WHERE guest) AS guest_events, count(*) FILTER (WHERE late) AS late_events,
       count(*) FILTER (WHERE early) AS early_events, count(*) FILTER (WHERE bad_online) AS bad_online
FROM e GROUP BY business_day, event_name
