SELECT source_file, line_no, anomaly_score, is_anomaly, label FROM scored
