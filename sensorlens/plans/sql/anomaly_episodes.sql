, flagged AS (
  SELECT unit_id, ts, min(station_id) AS station_id, max(anomaly_score) FILTER (WHERE is_anomaly = 1) AS score
  FROM scored GROUP BY unit_id, ts HAVING max(is_anomaly) = 1
),
starts AS (
  SELECT f.*, p.ts IS NULL AS begins
  FROM flagged f ASOF LEFT JOIN flagged q ON f.unit_id = q.unit_id AND f.ts > q.ts
  LEFT JOIN flagged p ON p.unit_id = q.unit_id AND p.ts = q.ts AND p.ts + INTERVAL 1 HOUR = f.ts
),
runs AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY unit_id ORDER BY ts) AS grp FROM starts
)
SELECT unit_id, min(ts) AS start_ts, min(station_id) AS station_id, max(ts) AS end_ts, CAST(count(*) AS INT) AS n_hours,
  max(score) AS max_score
FROM runs GROUP BY unit_id, grp
