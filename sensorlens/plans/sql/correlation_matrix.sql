SELECT x.variable AS var_x, y.variable AS var_y, regr_count(y.value, x.value) AS n_pairs,
  CASE WHEN regr_count(y.value, x.value) >= 2 AND regr_sxx(y.value, x.value) * regr_syy(y.value, x.value) > 0
       THEN regr_sxy(y.value, x.value) / sqrt(regr_sxx(y.value, x.value) * regr_syy(y.value, x.value)) END AS corr
FROM (SELECT * FROM (SELECT source_file, line_no, co, c6h6, nox, no2, t, rh, ah FROM clean) UNPIVOT INCLUDE NULLS (value FOR variable IN (co, c6h6, nox, no2, t, rh, ah))) x
JOIN (SELECT * FROM (SELECT source_file, line_no, co, c6h6, nox, no2, t, rh, ah FROM clean) UNPIVOT INCLUDE NULLS (value FOR variable IN (co, c6h6, nox, no2, t, rh, ah))) y USING (source_file, line_no)
GROUP BY x.variable, y.variable
