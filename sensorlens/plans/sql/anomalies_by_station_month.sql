SELECT station_id, CAST(year(ts) AS INT) AS year, month, count(*) AS n_rows, count(*) FILTER (WHERE is_anomaly = 1) AS n_anomalies
FROM scored GROUP BY station_id, year(ts), month
