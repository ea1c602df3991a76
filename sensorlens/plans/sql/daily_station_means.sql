SELECT station_id, CAST(ts AS DATE) AS day, variable, count(value) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM (UNPIVOT (SELECT station_id, ts, co, c6h6, nox, no2, t, rh, ah FROM clean) ON co, c6h6, nox, no2, t, rh, ah
      INTO NAME variable VALUE value)
GROUP BY station_id, CAST(ts AS DATE), variable
