"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the tables `raw_readings`, `stations`, `reviews`,
`workbook_files`, `model_features`, `model_nodes` and `model_params`, each as
`<name>.parquet`.
"""
