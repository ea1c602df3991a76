SELECT count(*) AS n_rows, count(*) FILTER (WHERE is_anomaly = 1) AS n_anomalies,
  coalesce(100.0 * count(*) FILTER (WHERE is_anomaly = 1) / nullif(count(*), 0), 0.0) AS rate_pct
FROM scored
