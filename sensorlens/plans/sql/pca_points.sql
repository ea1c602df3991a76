SELECT source_file, line_no, pca_1, pca_2, label, anomaly_score FROM scored WHERE pca_1 IS NOT NULL AND pca_2 IS NOT NULL
