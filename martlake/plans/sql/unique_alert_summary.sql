WITH a AS (
  SELECT DISTINCT ON (alert_id) * FROM monitor_alerts WHERE alert_time <= TIMESTAMPTZ '2024-12-31 12:00:00+00'
), w AS (
  SELECT 'all' AS "window", * FROM a
  UNION ALL
  SELECT 'last_24h', * FROM a WHERE alert_time > TIMESTAMPTZ '2024-12-30 12:00:00+00'
), g AS (
  SELECT "window", 'severity' AS grouping, severity AS value, count(*) AS alert_count,
         coalesce(list_sort(list_distinct(list(feature_name) FILTER (WHERE feature_name IS NOT NULL))), []) AS features
  FROM w GROUP BY ALL
  UNION ALL
  SELECT "window", 'alert_type', alert_type, count(*),
         coalesce(list_sort(list_distinct(list(feature_name) FILTER (WHERE feature_name IS NOT NULL))), [])
  FROM w GROUP BY ALL
), t AS (
  SELECT v."window", 'total' AS grouping, NULL::VARCHAR AS value, count(w.alert_id) AS alert_count,
         coalesce(list_sort(list_distinct(list(w.feature_name) FILTER (WHERE w.feature_name IS NOT NULL))), []) AS features
  FROM (VALUES ('all'), ('last_24h')) v("window") LEFT JOIN w ON w."window" = v."window"
  GROUP BY ALL
)
SELECT * FROM t UNION ALL SELECT * FROM g
