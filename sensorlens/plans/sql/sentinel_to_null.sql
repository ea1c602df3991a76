SELECT source_file, line_no, co, c6h6, nox, no2, t, rh, ah FROM nums
