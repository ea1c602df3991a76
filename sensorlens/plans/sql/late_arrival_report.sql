SELECT s.station_id, count(*) AS n_lines,
  count(*) FILTER (WHERE epoch_us(f.first_received) - epoch_us(s.ts) > CAST(86400000000 AS BIGINT)) AS n_late,
  100.0 * count(*) FILTER (WHERE epoch_us(f.first_received) - epoch_us(s.ts) > CAST(86400000000 AS BIGINT)) / count(*) AS late_pct,
  max((epoch_us(f.first_received) - epoch_us(s.ts)) / 3600000000.0) AS max_delay_hours
FROM stamped s JOIN (SELECT source_file, line_no, min(received_at) AS first_received FROM raw_readings GROUP BY ALL) f
  USING (source_file, line_no)
WHERE s.ts IS NOT NULL
GROUP BY s.station_id
