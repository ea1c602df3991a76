SELECT hour, label, variable, count(value) AS n, avg(value) AS mean
FROM (UNPIVOT (SELECT hour, label, co, c6h6, nox, no2, t, rh, ah FROM scored) ON co, c6h6, nox, no2, t, rh, ah
      INTO NAME variable VALUE value)
GROUP BY hour, label, variable
