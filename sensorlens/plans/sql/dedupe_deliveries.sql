SELECT cur.*, CAST(d.n AS INT) AS n_deliveries
FROM cur JOIN (SELECT source_file, line_no, count(DISTINCT received_at) AS n FROM raw_readings GROUP BY source_file, line_no) d
  USING (source_file, line_no)
