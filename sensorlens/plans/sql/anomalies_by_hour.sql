SELECT hour, count(*) FILTER (WHERE is_anomaly = 1) AS n_anomalies FROM scored GROUP BY hour ORDER BY hour
