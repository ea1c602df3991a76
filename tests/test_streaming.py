"""Incremental and streaming jobs: restarts resume, partial batches are redone, results equal batch jobs.

The hand-made lines and the unfinished batch file are made up for the tests.
"""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.operators.cleaning import clean_readings, current_lines
from sensorlens.operators.detector import detect_anomalies
from sensorlens.plans.common import stored_model
from sensorlens.schema import LANDED_SCHEMA, SCORED_COLUMNS
from sensorlens.sources.tables import read_landed
from sensorlens.streaming.daily_counts import compact as counts_compact
from sensorlens.streaming.daily_counts import daily_count_view, start_daily_count_stream
from sensorlens.streaming.scoring import compact as scoring_compact
from sensorlens.streaming.scoring import scored_view, start_scoring_stream
from sensorlens.streaming.workbooks import start_workbook_stream, workbook_view
from tests.test_cleaning import landed_row
from tests.workbook_files import sample_rows, xlsx_bytes, zipped

D1, D2, D3 = dt.datetime(2004, 4, 1, 9), dt.datetime(2004, 4, 2, 9), dt.datetime(2004, 4, 3, 9)


def hand_lines(spark):
    rows = [
        landed_row("a.csv", 2, D1, "01/04/2004", "08.00.00", co="1,0"),
        landed_row("a.csv", 2, D1, "01/04/2004", "08.00.00", co="1,0"),
        landed_row("a.csv", 3, D1, "01/04/2004", "99.00.00"),
        landed_row("a.csv", 2, D2, "01/04/2004", "08.00.00", co="1,4"),
        landed_row("b.csv", 2, D2, "02/04/2004", "07:00:00"),
        landed_row("a.csv", 3, D3, "01/04/2004", "09.00.00"),
        landed_row("b.csv", 2, D3, "junk", "07:00:00"),
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def stage(spark, raw, folder, days):
    """Write the lines received on `days` as one folder per day, stamped with that day."""
    part = raw.where(F.to_date("received_at").isin(days)).withColumn("day", F.to_date("received_at"))
    part.repartition("day").write.mode("append").partitionBy("day").parquet(folder)
    for day in days:
        for name in os.listdir(f"{folder}/day={day}"):
            stamp = dt.datetime.fromisoformat(day).timestamp()
            os.utime(f"{folder}/day={day}/{name}", (stamp, stamp))


def test_scoring_stream_restart_equals_batch(spark, scratch, data_root):
    data_dir = str(data_root / "sf0.001")
    raw = read_landed(spark, data_dir)
    model = stored_model(spark, data_dir)
    days = sorted(str(r[0]) for r in raw.select(F.to_date("received_at")).distinct().collect())
    landing, sink, ckpt = str(scratch / "landing"), str(scratch / "sink"), str(scratch / "ckpt")
    half = len(days) // 2
    stage(spark, raw, landing, days[:half])
    start_scoring_stream(spark, landing, model, sink, ckpt, files_per_batch=100).awaitTermination()
    stage(spark, raw, landing, days[half:])
    start_scoring_stream(spark, landing, model, sink, ckpt, files_per_batch=100, compact_every=2).awaitTermination()
    assert list((scratch / "sink" / "log").glob("compacted=*"))
    got = scored_view(spark, sink).select(*SCORED_COLUMNS)
    want = detect_anomalies(clean_readings(raw), model).select(*SCORED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    table = scoring_compact(spark, sink, str(scratch / "scored_table")).select(*SCORED_COLUMNS)
    assert table.count() == want.count() and table.exceptAll(want).count() == 0


def test_daily_counts_stream_matches_direct_count(spark, scratch, data_root):
    data_dir = str(data_root / "sf0.001")
    raw = read_landed(spark, data_dir)
    model = stored_model(spark, data_dir)
    days = sorted(str(r[0]) for r in raw.select(F.to_date("received_at")).distinct().collect())
    landing, sink, ckpt = str(scratch / "landing"), str(scratch / "sink"), str(scratch / "ckpt")
    stage(spark, raw, landing, days[: len(days) // 3])
    start_daily_count_stream(spark, landing, model, sink, ckpt, files_per_batch=80).awaitTermination()
    stage(spark, raw, landing, days[len(days) // 3:])
    start_daily_count_stream(spark, landing, model, sink, ckpt, files_per_batch=80, compact_every=2).awaitTermination()
    assert list((scratch / "sink" / "log").glob("compacted=*"))
    got = {(r["station_id"], r["day"]): tuple(r)[2:] for r in daily_count_view(spark, sink).collect()}
    # Direct count: earliest delivery of every line, scored, 48-hour rule applied row by row.
    first = raw.withColumn("_r", F.row_number().over(Window.partitionBy("source_file", "line_no").orderBy("received_at")))
    first = first.where("_r = 1").drop("_r")
    earliest = current_lines(first, columns=(*[c for c in first.columns if c not in ("source_file", "line_no")],))
    scored = detect_anomalies(clean_readings(earliest), model).join(first.select("source_file", "line_no", "received_at"), ["source_file", "line_no"])
    pdf = scored.select("station_id", "ts", "received_at", "is_anomaly").toPandas()
    pdf["late"] = pdf["received_at"] > pdf["ts"] + pd.Timedelta(hours=48)
    pdf["day"] = pdf["ts"].dt.date
    want = {}
    for (s, d), g in pdf.groupby(["station_id", "day"]):
        n = int((~g["late"]).sum())
        if n:
            want[(s, d)] = (n, int(((~g["late"]) & (g["is_anomaly"] == 1)).sum()), int(g["late"].sum()))
    assert got == want
    table = {(r["station_id"], r["day"]): tuple(r)[2:] for r in counts_compact(spark, sink, str(scratch / "counts")).collect()}
    assert table == want


def test_workbook_stream_decodes_each_file_once(spark, scratch):
    uploads = scratch / "uploads"
    (uploads / "st1").mkdir(parents=True)
    good = xlsx_bytes(sample_rows())
    (uploads / "st1" / "a.xlsx").write_bytes(good)
    sink, ckpt = str(scratch / "sink"), str(scratch / "ckpt")
    start_workbook_stream(spark, str(uploads), sink, ckpt).awaitTermination()
    (uploads / "st1" / "b.zip").write_bytes(zipped("r.xlsx", good))
    (uploads / "st1" / "c.xlsx").write_bytes(good[:50])
    start_workbook_stream(spark, str(uploads), sink, ckpt).awaitTermination()
    start_workbook_stream(spark, str(uploads), sink, ckpt).awaitTermination()
    readings, quarantine = workbook_view(spark, sink, base=str(uploads))
    assert sorted((r["path"], r["row_number"]) for r in readings.collect()) == sorted(
        [(p, n) for p in ("st1/a.xlsx", "st1/b.zip") for n in (2, 3, 5)]
    )
    assert [r["path"] for r in quarantine.collect()] == ["st1/c.xlsx"]
