, cities AS (
  SELECT station_id, min(lower(trim(regexp_replace(city, '\s+', ' ', 'g')))) AS city_key FROM stations GROUP BY station_id
),
placed AS (
  SELECT s.source_file, s.line_no, s.station_id, s.ts, s.is_anomaly, c.city_key
  FROM scored s LEFT JOIN cities c ON c.station_id = s.station_id
),
others AS (
  SELECT f.source_file, f.line_no, count(DISTINCT o.station_id) AS n_others,
    count(DISTINCT o.station_id) FILTER (WHERE o.is_anomaly = 1) AS n_others_flagged
  FROM placed f JOIN placed o ON o.city_key = f.city_key AND o.ts = f.ts AND o.station_id <> f.station_id
  WHERE f.is_anomaly = 1 GROUP BY f.source_file, f.line_no
)
SELECT f.source_file, f.line_no, f.station_id, f.ts, f.city_key, coalesce(o.n_others, 0) AS n_others,
  coalesce(o.n_others_flagged, 0) AS n_others_flagged, o.n_others_flagged / o.n_others AS share_flagged
FROM placed f LEFT JOIN others o ON o.source_file = f.source_file AND o.line_no = f.line_no
WHERE f.is_anomaly = 1
