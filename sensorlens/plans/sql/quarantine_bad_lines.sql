SELECT source_file, line_no, station_id, unit_id, received_at, date_text, time_text,
  CASE WHEN coalesce(trim(date_text), '') = '' AND coalesce(trim(time_text), '') = ''
        AND coalesce(trim(co_gt), '') = '' AND coalesce(trim(pt08_s1_co), '') = '' AND coalesce(trim(nmhc_gt), '') = ''
        AND coalesce(trim(c6h6_gt), '') = '' AND coalesce(trim(pt08_s2_nmhc), '') = '' AND coalesce(trim(nox_gt), '') = ''
        AND coalesce(trim(pt08_s3_nox), '') = '' AND coalesce(trim(no2_gt), '') = '' AND coalesce(trim(pt08_s4_no2), '') = ''
        AND coalesce(trim(pt08_s5_o3), '') = '' AND coalesce(trim(t), '') = '' AND coalesce(trim(rh), '') = ''
        AND coalesce(trim(ah), '') = '' THEN 'empty line'
       WHEN NOT date_ok THEN 'bad date' ELSE 'bad time' END AS reason
FROM stamped WHERE ts IS NULL
