, vals AS (
  SELECT station_id, unit_id, ts, variable, avg(value) AS value
  FROM (UNPIVOT clean ON co, c6h6, nox, no2, t, rh, ah INTO NAME variable VALUE value)
  GROUP BY station_id, unit_id, ts, variable
),
diffs AS (
  SELECT a.station_id, a.unit_id, a.variable, a.ts, a.value - median(b.value) AS diff
  FROM vals a JOIN vals b ON b.station_id = a.station_id AND b.ts = a.ts AND b.variable = a.variable AND b.unit_id <> a.unit_id
  GROUP BY a.station_id, a.unit_id, a.variable, a.ts, a.value
)
SELECT station_id, unit_id, variable, CAST(date_trunc('month', ts) AS DATE) AS month_start, count(*) AS n_hours,
  round(avg(diff), 12) AS mean_diff, round(avg(abs(diff)), 12) AS mean_abs_diff
FROM diffs GROUP BY ALL
