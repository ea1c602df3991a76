SELECT source_file, line_no, station_id, unit_id, ts,
  CAST(co AS FLOAT) AS co, CAST(c6h6 AS FLOAT) AS c6h6, CAST(nox AS FLOAT) AS nox, CAST(no2 AS FLOAT) AS no2,
  CAST(t AS FLOAT) AS t, CAST(rh AS FLOAT) AS rh, CAST(ah AS FLOAT) AS ah,
  CAST(hour AS TINYINT) AS hour, CAST(dayofweek AS TINYINT) AS dayofweek, CAST(month AS TINYINT) AS month
FROM clean
