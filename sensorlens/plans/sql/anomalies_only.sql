SELECT source_file, line_no, station_id, unit_id, ts, label, anomaly_score FROM scored WHERE is_anomaly = 1
