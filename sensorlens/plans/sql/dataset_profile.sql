SELECT count(*) AS n_rows, CAST(10 AS INT) AS n_numeric_columns FROM clean
