SELECT source_file, line_no, station_id, unit_id, ts, label, anomaly_score FROM scored WHERE ts >= TIMESTAMP '2004-12-01 00:00:00' AND ts < TIMESTAMP '2005-02-01 00:00:00'
