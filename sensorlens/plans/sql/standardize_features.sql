SELECT source_file, line_no,
  max(z) FILTER (WHERE position = 0) AS z_co, max(z) FILTER (WHERE position = 1) AS z_c6h6,
  max(z) FILTER (WHERE position = 2) AS z_nox, max(z) FILTER (WHERE position = 3) AS z_no2,
  max(z) FILTER (WHERE position = 4) AS z_t, max(z) FILTER (WHERE position = 5) AS z_rh,
  max(z) FILTER (WHERE position = 6) AS z_ah
FROM zlong GROUP BY source_file, line_no
