"""Inputs shared by the jobs: landed lines, clean readings, the stored model, scored readings.

Clean and scored readings are written once per snapshot of their input files
(paths, sizes and modification times) below the session's work folder and
read back by every later job, also in later sessions that share the folder.
Reports therefore never rescore; a changed input or library version gets fresh
tables instead of stale ones.  The tables are laid out by time, so a period filter
skips the files of other periods.  Landed lines go straight into the table that is
asked for first; the scored table holds the clean readings too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens import __version__
from sensorlens.functions.parsing import landed_timestamp
from sensorlens.operators.cleaning import clean_readings, delivery_columns
from sensorlens.operators.detector import detect_anomalies, with_z
from sensorlens.schema import CLEAN_COLUMNS, LINE_KEY, SCORED_COLUMNS
from sensorlens.session import new_run_dir, work_root
from sensorlens.sources.folders import new_attempt_name, newest_committed
from sensorlens.sources.model_store import DetectorModel, model_from_frames
from sensorlens.sources.tables import read_landed, read_table, table_path

MODEL_TABLES = ("model_features", "model_nodes", "model_params")
#: Readings in a file of a written table: at least, where there are tasks to spare, and about, in large tables.
LEAST_ROWS, FULL_ROWS = 20_000, 1_000_000
#: About as many landed lines are sorted and parsed by a task in large tables.
TASK_LINES = 500_000


def _hadoop(spark: SparkSession):
    try:
        return spark._jvm, spark._jsc.hadoopConfiguration()
    except AttributeError:
        return None, None


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> tuple | None:
    """(path, length, modification time) of every file under `paths`, or None if unavailable."""
    jvm, conf = _hadoop(spark)
    if jvm is None:
        return None
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if not fs.exists(hp):
            out.append((p, -1, -1))
            continue
        it = fs.listFiles(hp, True)
        while it.hasNext():
            st = it.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def _snapshot(spark: SparkSession, job: str, inputs: Sequence[str]) -> str | None:
    """Folder of `job`'s table for the present `inputs` files, or None if these cannot be told apart."""
    fp = input_fingerprint(spark, inputs)
    if fp is None:
        return None
    tag = hashlib.sha1(repr((__version__, fp)).encode()).hexdigest()
    return f"{work_root(spark)}/sensorlens/{job}/snapshot-{tag}"


def written(spark: SparkSession, job: str, inputs: Sequence[str]) -> DataFrame | None:
    """The table that `job` wrote for the present `inputs` files, if it did."""
    folder = _snapshot(spark, job, inputs)
    path = newest_committed(spark, folder) if folder else None
    return spark.read.parquet(path) if path else None


def materialized(spark: SparkSession, job: str, inputs: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """Write `build()` once per snapshot of the `inputs` files and return the written table."""
    table = written(spark, job, inputs)
    if table is not None:
        return table
    folder = _snapshot(spark, job, inputs)
    path = f"{folder}/{new_attempt_name()}" if folder else new_run_dir(spark, job)
    build().write.parquet(path)
    return spark.read.parquet(path)


def stable_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder for `job` that is the same on every run over `data_dir` (reruns add a new version)."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/sensorlens/{job}/{tag}"


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir)


def _fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings worked out from the landed lines, in time order, each partition holding a period of its own.

    The days' numbers of lines say where a reading goes, so the readings are worked out once only;
    Spark's own range partitioning would do so twice. They also say how many tasks it takes, so that
    the lines of a task are as many in a large table as in a small one.
    """
    lines = landed(spark, data_dir)
    day = F.to_date(landed_timestamp("date_text", F.lit("0.00.00")))
    texts = lines.groupBy("date_text").agg(F.count(F.lit(1)).alias("n"))
    days = texts.groupBy(day.alias("day")).agg(F.sum("n").alias("n")).orderBy("day").collect()
    n_lines, total, places = sum(r["n"] for r in days), 0, []
    for r in days:
        if r["day"] is not None:
            places.append((r["day"], total, r["n"]))
            total += r["n"]
    cores = spark.sparkContext.defaultParallelism
    n_files = 1 + min(total // LEAST_ROWS, total // FULL_ROWS + cores)
    n_tasks = 1 + min(n_lines // LEAST_ROWS, n_lines // TASK_LINES + cores)
    # deliveries of a line meet before they are sorted, so that they are sorted once
    readings = clean_readings(lines.select(*LINE_KEY, *delivery_columns(lines)).repartition(n_tasks, *LINE_KEY))
    table = spark.createDataFrame(places, "_day date, _before long, _n long")
    place = F.col("_before") + F.col("_n") * (F.hour("ts") * 60 + F.minute("ts")) / 1440
    placed = readings.join(F.broadcast(table), F.to_date("ts") == F.col("_day"), "left")
    dealt = placed.repartitionById(n_files, F.floor(place * n_files / max(total, 1)).cast("int"))
    return dealt.select(*readings.columns).sortWithinPartitions("ts")


def _scored_inputs(data_dir: str) -> list[str]:
    return [table_path(data_dir, t) for t in ("raw_readings", *MODEL_TABLES)]


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the folder's landed lines, written once per input snapshot."""
    readings = written(spark, "scored_readings", _scored_inputs(data_dir))
    if readings is None:
        inputs = [table_path(data_dir, "raw_readings")]
        readings = materialized(spark, "clean_readings", inputs, lambda: _fresh(spark, data_dir))
    return readings.select(*[c for c in CLEAN_COLUMNS if c in readings.columns])


def stored_model(spark: SparkSession, data_dir: str) -> DetectorModel:
    """The model stored as tables in the data folder."""
    return model_from_frames(*(read_table(spark, data_dir, t) for t in MODEL_TABLES))


def scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written scored table: scored readings plus each row's mean path and raw score."""

    def build() -> DataFrame:
        readings = written(spark, "clean_readings", [table_path(data_dir, "raw_readings")])
        if readings is None:
            readings = _fresh(spark, data_dir)
        return detect_anomalies(readings, stored_model(spark, data_dir), keep_raw=True)

    return materialized(spark, "scored_readings", _scored_inputs(data_dir), build)


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored readings (clean readings plus flag, label, score and two components), written once."""
    return scored_table(spark, data_dir).select(*SCORED_COLUMNS)


def scored_with_z(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Scored readings with the model's z columns, for distance-based metrics."""
    model = stored_model(spark, data_dir)
    return with_z(scored(spark, data_dir), model), [f"z_{f}" for f in model.features]

