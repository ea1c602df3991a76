"""CSV export of ordered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(ordered: DataFrame, path: str) -> str:
    """Write an ordered DataFrame as a CSV folder: UTF-8, header row, commas, no index.

    The global sort range-partitions the rows and each task writes its range
    to its own part file, so reading the part files in name order gives the
    rows in the DataFrame's order; there is no row cap.
    """
    (
        ordered.write.mode("error")
        .option("header", True)
        .option("sep", ",")
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .csv(path)
    )
    return path
