SELECT variable, count(value) AS count, round_even(avg(value), 3) AS mean, round_even(stddev_samp(value), 3) AS std,
  round_even(min(value), 3) AS min, round_even(quantile_cont(value, 0.25), 3) AS q25,
  round_even(quantile_cont(value, 0.5), 3) AS q50, round_even(quantile_cont(value, 0.75), 3) AS q75,
  round_even(max(value), 3) AS max
FROM (SELECT * FROM (SELECT co, c6h6, nox, no2, t, rh, ah FROM scored) UNPIVOT INCLUDE NULLS (value FOR variable IN (co, c6h6, nox, no2, t, rh, ah)))
GROUP BY variable
