SELECT source_file, line_no, station_id, unit_id, ts, label, anomaly_score FROM scored WHERE month IN (12, 1, 2, 3)
