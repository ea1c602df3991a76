, vals AS (
  SELECT variable, value FROM (UNPIVOT (SELECT co, c6h6, nox, no2, t, rh, ah FROM scored) ON co, c6h6, nox, no2, t, rh, ah
    INTO NAME variable VALUE value)
),
rng AS (SELECT variable, min(value) AS lo_v, max(value) AS hi_v FROM vals GROUP BY variable),
binned AS (
  SELECT v.variable, r.lo_v, r.hi_v,
    CAST(CASE WHEN r.hi_v = r.lo_v THEN 0 ELSE least(floor(40 * (v.value - r.lo_v) / (r.hi_v - r.lo_v)), 39) END AS INT) AS bin
  FROM vals v JOIN rng r USING (variable)
)
SELECT variable, bin, lo_v + bin * ((hi_v - lo_v) / 40) AS lo, lo_v + (bin + 1) * ((hi_v - lo_v) / 40) AS hi, count(*) AS n
FROM binned GROUP BY variable, bin, lo_v, hi_v
