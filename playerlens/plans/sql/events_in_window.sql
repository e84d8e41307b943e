-- Distinct events of the snapshot names in the padded business-day range.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM game_events
  WHERE event_name IN ('login', 'logout', 'game_ranked_start', 'game_unranked_start', 'game_ranked_end',
                       'game_unranked_end', 'development_talent', 'daily_quest', 'iaa_end', 'diamond_consume')
    AND event_time >= TIMESTAMP '2024-01-01 08:00:00' AND event_time < TIMESTAMP '2024-06-30 08:00:00'
) WHERE rn = 1
