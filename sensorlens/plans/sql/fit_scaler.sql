, meds AS (
  SELECT median(co) AS co, median(c6h6) AS c6h6, median(nox) AS nox, median(no2) AS no2,
    median(t) AS t, median(rh) AS rh, median(ah) AS ah FROM clean
),
imp AS (
  SELECT coalesce(c.co, m.co) AS co, coalesce(c.c6h6, m.c6h6) AS c6h6, coalesce(c.nox, m.nox) AS nox,
    coalesce(c.no2, m.no2) AS no2, coalesce(c.t, m.t) AS t, coalesce(c.rh, m.rh) AS rh, coalesce(c.ah, m.ah) AS ah
  FROM clean c CROSS JOIN meds m
)
SELECT variable AS feature, CAST(CASE variable WHEN 'co' THEN 0 WHEN 'c6h6' THEN 1 WHEN 'nox' THEN 2 WHEN 'no2' THEN 3
    WHEN 't' THEN 4 WHEN 'rh' THEN 5 ELSE 6 END AS INT) AS position,
  avg(value) AS mean, CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS scale
FROM (UNPIVOT imp ON co, c6h6, nox, no2, t, rh, ah INTO NAME variable VALUE value)
GROUP BY variable
