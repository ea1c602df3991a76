SELECT station_id, variable, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_missing,
  100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS missing_pct
FROM (SELECT * FROM (SELECT station_id, co, c6h6, nox, no2, t, rh, ah FROM clean) UNPIVOT INCLUDE NULLS (value FOR variable IN (co, c6h6, nox, no2, t, rh, ah)))
GROUP BY station_id, variable
