-- Every daily metric per player and day; keys from any metric, absent metrics null.
WITH ev AS (
  SELECT *, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         hour(event_time - INTERVAL 8 HOUR) AS bh
  FROM game_events WHERE account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
m AS (
  SELECT account_id, event_time AS t, CAST(event_time - INTERVAL 8 HOUR AS DATE) AS real_date,
         CASE WHEN event_name IN ('game_ranked_start', 'game_ranked_end') THEN 'ranked' ELSE 'unranked' END AS mode,
         event_name LIKE '%_start' AS is_start
  FROM game_events
  WHERE account_id IS NOT NULL
    AND event_name IN ('game_ranked_start', 'game_unranked_start', 'game_ranked_end', 'game_unranked_end')
),
s AS (SELECT DISTINCT account_id, real_date, mode, t FROM m WHERE is_start),
e AS (SELECT account_id, real_date, mode, t FROM m WHERE NOT is_start),
dur AS (
  SELECT s.account_id, s.real_date, s.mode, floor((epoch_us(min(e.t)) - epoch_us(s.t)) / 1000000) AS seconds
  FROM s JOIN e ON s.account_id = e.account_id AND s.real_date = e.real_date AND s.mode = e.mode AND e.t > s.t
  GROUP BY s.account_id, s.real_date, s.mode, s.t
),
gap AS (
  SELECT a.account_id, a.real_date, a.mode, floor((epoch_us(min(b.t)) - epoch_us(a.t)) / 1000000) AS seconds
  FROM s a JOIN s b ON a.account_id = b.account_id AND a.real_date = b.real_date AND a.mode = b.mode AND b.t > a.t
  GROUP BY a.account_id, a.real_date, a.mode, a.t
),
simple AS (
  SELECT account_id, real_date,
    sum(CASE WHEN event_name = 'logout' AND online_time >= 0 THEN least(online_time / 60.0, 180.0) END) AS online_time,
    CAST(min(CASE WHEN event_name = 'login' AND bh >= 5 THEN bh END) AS INTEGER) AS first_hour,
    max(CASE WHEN event_name = 'login' THEN 1 END) AS login_counts,
    sum(CASE WHEN event_name = 'game_ranked_end' THEN 1 END) AS game_ranked_counts,
    sum(CASE WHEN event_name = 'game_unranked_end' THEN 1 END) AS game_unranked_counts,
    max(CASE WHEN event_name = 'logout' THEN level END) AS level,
    max(CASE WHEN event_name = 'logout' THEN level_training END) AS level_training,
    max(CASE WHEN event_name = 'development_talent' THEN 1 END) AS development_talent,
    sum(CASE WHEN event_name = 'daily_quest' THEN 1 END) AS quest,
    max(CASE WHEN event_name = 'iaa_end' AND iaa_result = '成功' AND iaa_type = 'reward' THEN iaa_daily_count END) AS iaa_daily_count,
    sum(CASE WHEN event_name = 'diamond_consume' AND diamond_consume_amount > 0 THEN diamond_consume_amount END) AS diamond_consume,
    bool_or((event_name = 'logout' AND online_time >= 0) OR (event_name = 'login')
            OR event_name IN ('game_ranked_end', 'game_unranked_end', 'development_talent', 'daily_quest')
            OR (event_name = 'iaa_end' AND iaa_result = '成功' AND iaa_type = 'reward')
            OR (event_name = 'diamond_consume' AND diamond_consume_amount > 0)) AS any_metric
  FROM ev GROUP BY account_id, real_date
),
mt AS (
  SELECT account_id, real_date,
         CAST(sum(CASE WHEN mode = 'ranked' THEN seconds END) AS BIGINT) AS game_ranked_time,
         CAST(sum(CASE WHEN mode = 'unranked' THEN seconds END) AS BIGINT) AS game_unranked_time
  FROM dur GROUP BY account_id, real_date
),
mg AS (
  SELECT account_id, real_date,
         CAST(sum(CASE WHEN mode = 'ranked' THEN seconds END) AS BIGINT) AS game_ranked_next_time,
         CAST(sum(CASE WHEN mode = 'unranked' THEN seconds END) AS BIGINT) AS game_unranked_next_time
  FROM gap GROUP BY account_id, real_date
),
keys AS (
  SELECT account_id, real_date FROM simple WHERE any_metric
  UNION SELECT account_id, real_date FROM mt UNION SELECT account_id, real_date FROM mg
),
activity AS (
  SELECT k.account_id, k.real_date, s.online_time, s.first_hour, s.login_counts, mt.game_ranked_time,
         mt.game_unranked_time, mg.game_ranked_next_time, mg.game_unranked_next_time, s.game_ranked_counts,
         s.game_unranked_counts, s.level, s.level_training, s.development_talent, s.quest, s.iaa_daily_count,
         s.diamond_consume
  FROM keys k
  LEFT JOIN simple s ON s.account_id = k.account_id AND s.real_date = k.real_date
  LEFT JOIN mt ON mt.account_id = k.account_id AND mt.real_date = k.real_date
  LEFT JOIN mg ON mg.account_id = k.account_id AND mg.real_date = k.real_date
)
SELECT * FROM activity
