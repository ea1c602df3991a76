SELECT station_id, unit_id, ts, co AS value, is_anomaly, source_file, line_no FROM scored WHERE co IS NOT NULL
ORDER BY station_id, unit_id, ts, source_file, line_no
