SELECT source_file, line_no, station_id, unit_id, ts, anomaly_score FROM scored s
WHERE is_anomaly = 1 AND NOT EXISTS (
  SELECT 1 FROM reviews r WHERE r.station_id = s.station_id AND r.unit_id = s.unit_id AND r.reading_ts = s.ts)
