SELECT source_file, line_no, ts, hour, dayofweek, month FROM clean
