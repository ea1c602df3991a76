SELECT source_file, line_no, date_text, time_text, co_gt, c6h6_gt, nox_gt, no2_gt, t, rh, ah FROM cur
WHERE NOT (coalesce(trim(date_text), '') = '' AND coalesce(trim(time_text), '') = '' AND coalesce(trim(co_gt), '') = ''
  AND coalesce(trim(c6h6_gt), '') = '' AND coalesce(trim(nox_gt), '') = '' AND coalesce(trim(no2_gt), '') = ''
  AND coalesce(trim(t), '') = '' AND coalesce(trim(rh), '') = '' AND coalesce(trim(ah), '') = '')
