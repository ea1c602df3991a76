SELECT source_file, line_no, ts FROM stamped
