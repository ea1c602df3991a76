SELECT source_file, line_no, date_text, time_text, co_gt, c6h6_gt, nox_gt, no2_gt, t, rh, ah FROM cur
