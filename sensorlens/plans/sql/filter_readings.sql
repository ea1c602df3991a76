SELECT source_file, line_no, station_id, unit_id, ts, label, anomaly_score FROM scored WHERE ts >= TIMESTAMP '2004-06-01 00:00:00' AND ts < TIMESTAMP '2005-02-01 00:00:00' AND label IN ('normal', 'anomalous') AND month IN (1, 6, 7, 8) AND hour BETWEEN 6 AND 20 AND anomaly_score >= -0.1
