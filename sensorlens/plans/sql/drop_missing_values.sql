SELECT source_file, line_no, ts, co, nox FROM clean WHERE co IS NOT NULL AND nox IS NOT NULL
