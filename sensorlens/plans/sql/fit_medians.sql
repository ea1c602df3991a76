SELECT variable AS feature, CAST(CASE variable WHEN 'co' THEN 0 WHEN 'c6h6' THEN 1 WHEN 'nox' THEN 2 WHEN 'no2' THEN 3
    WHEN 't' THEN 4 WHEN 'rh' THEN 5 ELSE 6 END AS INT) AS position,
  count(value) AS n_values, median(value) AS median
FROM (UNPIVOT (SELECT co, c6h6, nox, no2, t, rh, ah FROM clean) ON co, c6h6, nox, no2, t, rh, ah INTO NAME variable VALUE value)
GROUP BY variable
