SELECT * FROM ${threshold_alerts}
