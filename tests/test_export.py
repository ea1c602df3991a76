"""CSV export keeps the table's order across part files."""

import csv
import glob

from pyspark.sql import functions as F

from sensorlens.sources.export import export_csv


def test_part_files_in_name_order_keep_row_order(spark, scratch):
    df = spark.range(0, 5000, numPartitions=6).select(
        F.col("id"), (F.col("id") * 7919 % 1000).cast("double").alias("score"), F.lit(None).cast("double").alias("gap")
    )
    ordered = df.orderBy(F.desc("score"), F.asc("id"))
    path = export_csv(ordered, str(scratch / "export"))
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            reader = csv.reader(fh)
            assert next(reader) == ["id", "score", "gap"]
            rows.extend(reader)
    want = [(r["id"], r["score"]) for r in ordered.collect()]
    assert [(int(a), float(b)) for a, b, _ in rows] == want
    assert all(g == "" for _, _, g in rows)
