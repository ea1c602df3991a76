-- Current delivery of every landed line, then typed readings (DuckDB dialect).
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at DESC) AS _rn
    FROM raw_readings) WHERE _rn = 1
),
parts AS (
  SELECT *,
    trim(date_text) AS _d, trim(time_text) AS _t
  FROM cur
),
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(_d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(split_part(_d, '/', 1) AS INT) END AS _dd,
    CASE WHEN regexp_full_match(_d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(split_part(_d, '/', 2) AS INT) END AS _mm,
    CASE WHEN regexp_full_match(_d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(split_part(_d, '/', 3) AS INT) END AS _yy,
    CASE WHEN regexp_full_match(_t, '[0-9]{1,2}[.][0-9]{2}[.][0-9]{2}') OR regexp_full_match(_t, '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN replace(_t, '.', ':') END AS _tc
  FROM parts
),
timed AS (
  SELECT *,
    (_mm BETWEEN 1 AND 12 AND _dd >= 1 AND _yy >= 1
      AND _dd <= day(last_day(make_date(_yy, CASE WHEN _mm BETWEEN 1 AND 12 THEN _mm ELSE 1 END, 1)))) AS _date_ok,
    CAST(split_part(_tc, ':', 1) AS INT) AS _h,
    CAST(split_part(_tc, ':', 2) AS INT) AS _mi,
    CAST(split_part(_tc, ':', 3) AS INT) AS _s
  FROM dated
),
stamped AS (
  SELECT *,
    coalesce(_date_ok, false) AS date_ok,
    coalesce(_h <= 23 AND _mi <= 59 AND _s <= 59, false) AS time_ok,
    CASE WHEN coalesce(_date_ok, false) AND coalesce(_h <= 23 AND _mi <= 59 AND _s <= 59, false)
         THEN CAST(make_timestamp(_yy, _mm, _dd, _h, _mi, CAST(_s AS DOUBLE)) AS TIMESTAMP) END AS ts
  FROM timed
),
nums AS (
  SELECT source_file, line_no, station_id, unit_id, ts, received_at,
    CASE WHEN regexp_full_match(trim(co_gt), '-?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(trim(co_gt), ',', '.') AS DOUBLE), -200) END AS co,
    CASE WHEN regexp_full_match(trim(c6h6_gt), '-?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(trim(c6h6_gt), ',', '.') AS DOUBLE), -200) END AS c6h6,
    CASE WHEN regexp_full_match(trim(nox_gt), '-?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(trim(nox_gt), ',', '.') AS DOUBLE), -200) END AS nox,
    CASE WHEN regexp_full_match(trim(no2_gt), '-?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(trim(no2_gt), ',', '.') AS DOUBLE), -200) END AS no2,
    CASE WHEN regexp_full_match(trim(t), '-?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(trim(t), ',', '.') AS DOUBLE), -200) END AS t,
    CASE WHEN regexp_full_match(trim(rh), '-?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(trim(rh), ',', '.') AS DOUBLE), -200) END AS rh,
    CASE WHEN regexp_full_match(trim(ah), '-?[0-9]+([.,][0-9]+)?') THEN nullif(CAST(replace(trim(ah), ',', '.') AS DOUBLE), -200) END AS ah
  FROM stamped
),
clean AS (
  SELECT source_file, line_no, station_id, unit_id, ts, co, c6h6, nox, no2, t, rh, ah,
    CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS dayofweek, CAST(month(ts) AS INT) AS month
  FROM nums WHERE ts IS NOT NULL
)
