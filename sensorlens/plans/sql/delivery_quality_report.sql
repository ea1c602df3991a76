, copies AS (SELECT *, count(*) AS _copies FROM raw_readings GROUP BY ALL),
per_line AS (
  SELECT source_file, line_no, min(station_id) AS station_id, sum(_copies) AS n_rows, count(*) AS n_distinct,
    count(DISTINCT received_at) AS n_received,
    count(DISTINCT (line_no, station_id, unit_id, date_text, time_text, co_gt, pt08_s1_co, nmhc_gt, c6h6_gt, pt08_s2_nmhc,
      nox_gt, pt08_s3_nox, no2_gt, pt08_s4_no2, pt08_s5_o3, t, rh, ah, _c15, _c16)) AS n_content
  FROM copies GROUP BY source_file, line_no
)
SELECT source_file, min(station_id) AS station_id, CAST(sum(n_rows) AS BIGINT) AS n_rows, count(*) AS n_lines,
  CAST(sum(n_rows - n_distinct) AS BIGINT) AS n_exact_copies,
  count(*) FILTER (WHERE n_received > 1) AS n_redelivered,
  count(*) FILTER (WHERE n_content > 1) AS n_corrected
FROM per_line GROUP BY source_file
