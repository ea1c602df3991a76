, cell AS (SELECT source_file, line_no, station_id, ts, v.variable, v.value FROM clean, LATERAL (VALUES ('co', co), ('c6h6', c6h6), ('nox', nox), ('no2', no2), ('t', t), ('rh', rh), ('ah', ah)) v(variable, value)),
known AS (SELECT station_id, variable, ts, avg(value) AS value FROM cell WHERE value IS NOT NULL GROUP BY ALL),
near AS (
  SELECT c.*, b.value AS before, c.ts - b.ts AS back, a.value AS after, a.ts - c.ts AS ahead FROM cell c
  ASOF LEFT JOIN known b ON c.station_id = b.station_id AND c.variable = b.variable AND c.ts >= b.ts
  ASOF LEFT JOIN known a ON c.station_id = a.station_id AND c.variable = a.variable AND c.ts <= a.ts
),
filled AS (
  SELECT source_file, line_no, station_id, ts, variable, value IS NULL AS missing,
    CASE WHEN value IS NOT NULL THEN value
         WHEN back <= INTERVAL 6 HOUR AND (ahead IS NULL OR back <= ahead) THEN before
         WHEN ahead <= INTERVAL 6 HOUR THEN after END AS value
  FROM near
)
SELECT source_file, line_no, station_id, ts,
  max(value) FILTER (variable = 'co') AS co,
  max(value) FILTER (variable = 'c6h6') AS c6h6,
  max(value) FILTER (variable = 'nox') AS nox,
  max(value) FILTER (variable = 'no2') AS no2,
  max(value) FILTER (variable = 't') AS t,
  max(value) FILTER (variable = 'rh') AS rh,
  max(value) FILTER (variable = 'ah') AS ah,
  CAST(count(*) FILTER (missing AND value IS NOT NULL) AS INT) AS n_filled
FROM filled GROUP BY source_file, line_no, station_id, ts
