SELECT month, ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month] AS month_name,
  count(*) FILTER (WHERE is_anomaly = 1) AS n_anomalies, count(*) AS n_rows,
  round_even(100.0 * count(*) FILTER (WHERE is_anomaly = 1) / count(*), 2) AS rate_pct
FROM scored GROUP BY month ORDER BY month
