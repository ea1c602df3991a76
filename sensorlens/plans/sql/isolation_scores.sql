SELECT source_file, line_no, mean_path, raw_score FROM raws
