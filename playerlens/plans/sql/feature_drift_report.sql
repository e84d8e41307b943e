-- Distance between the feature values of a month's new players and of those its revenue model learnt from.
WITH stored AS (
  SELECT *, register_date_utc8 >= DATE '2022-11-01' AS is_new FROM (
    SELECT * FROM ltv_cohorts QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC) = 1)
  WHERE register_date_utc8 BETWEEN DATE '2022-01-01' AND DATE '2022-04-30'
     OR register_date_utc8 BETWEEN DATE '2022-11-01' AND DATE '2022-11-30'
),
sizes AS (SELECT count(*) FILTER (NOT is_new) AS old_n, count(*) FILTER (is_new) AS new_n FROM stored),
wide AS (
  SELECT is_new, CAST(COLUMNS(* EXCLUDE (is_new, account_id, register_date, register_date_utc8, channel, first_player, country,
                                         revenue_60, revenue_90, revenue_120, revenue_180, updated_at)) AS DOUBLE) FROM stored
),
numbers AS (FROM wide UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (is_new))))),
filled AS (
  SELECT feature, is_new, x IS NULL OR isnan(x) AS absent, CASE WHEN x IS NULL OR isnan(x) THEN 0 ELSE x END AS x FROM numbers
),
steps AS (
  SELECT DISTINCT feature, x, count(*) FILTER (NOT is_new) OVER w AS old_so_far, count(*) FILTER (is_new) OVER w AS new_so_far
  FROM filled WINDOW w AS (PARTITION BY feature ORDER BY x)
),
moved AS (
  SELECT feature, max(abs(old_so_far / old_n - new_so_far / new_n)) AS drift FROM steps, sizes GROUP BY feature
),
texts AS (
  SELECT is_new, unnest([{feature: 'channel', x: channel}, {feature: 'first_player', x: first_player},
                         {feature: 'country', x: country}], recursive := true) FROM stored
),
shares AS (
  SELECT feature, x, count(*) FILTER (NOT is_new) AS old_x, count(*) FILTER (is_new) AS new_x FROM texts GROUP BY feature, x
)
SELECT feature, avg(absent::INT) FILTER (NOT is_new) AS train_missing, avg(absent::INT) FILTER (is_new) AS new_missing,
       avg(x) FILTER (NOT is_new) AS train_mean, avg(x) FILTER (is_new) AS new_mean, any_value(drift) AS drift
FROM filled JOIN moved USING (feature) GROUP BY feature
UNION ALL
SELECT feature, coalesce(sum(old_x) FILTER (x IS NULL), 0) / any_value(old_n), coalesce(sum(new_x) FILTER (x IS NULL), 0) / any_value(new_n), NULL, NULL,
       sum(abs(old_x / old_n - new_x / new_n)) / 2
FROM shares, sizes GROUP BY feature
