, rng AS (SELECT min(anomaly_score) AS lo_v, max(anomaly_score) AS hi_v FROM scored),
binned AS (
  SELECT s.label, r.lo_v, r.hi_v,
    CAST(CASE WHEN r.hi_v = r.lo_v THEN 0 ELSE least(floor(60 * (s.anomaly_score - r.lo_v) / (r.hi_v - r.lo_v)), 59) END AS INT) AS bin
  FROM scored s CROSS JOIN rng r
)
SELECT label, bin, lo_v + bin * ((hi_v - lo_v) / 60) AS lo, lo_v + (bin + 1) * ((hi_v - lo_v) / 60) AS hi, count(*) AS n
FROM binned GROUP BY label, bin, lo_v, hi_v
