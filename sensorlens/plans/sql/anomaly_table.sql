SELECT source_file, line_no, station_id, unit_id, strftime(ts, '%d/%m/%Y %H:%M') AS ts, co, c6h6, nox, no2, t, rh, ah,
  round_even(anomaly_score, 4) AS anomaly_score
FROM scored WHERE is_anomaly = 1 ORDER BY scored.anomaly_score DESC, source_file, line_no
