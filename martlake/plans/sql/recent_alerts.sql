SELECT * FROM monitor_alerts WHERE alert_time >= TIMESTAMPTZ '2024-12-01 00:00:00+00'
