"""Streaming daily anomaly counts per station with a 48-hour lateness limit.

Only the earliest delivery of a line counts.  Each micro-batch logs, for
every line it holds, its earliest delivery in the batch, scored, with its
station, day and whether it arrived more than the lateness limit after its
hour.  Counts are read from the log keeping each line's earliest delivery
over all batches, so re-deliveries are never counted, replays never double
count, and batches may arrive in any order.  A reading received more than
`lateness` after its hour is not counted but reported as dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.timing import micros_between
from sensorlens.operators.cleaning import add_calendar, delivery_columns, typed_deliveries
from sensorlens.operators.detector import detect_anomalies
from sensorlens.schema import LINE_KEY
from sensorlens.sources.model_store import DetectorModel
from sensorlens.streaming.batch_log import COMPACT_EVERY, BatchLog
from sensorlens.streaming.scoring import landed_stream, require_features

COUNT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("is_anomaly", T.IntegerType()),
    ]
)


def first_deliveries(batch: DataFrame) -> DataFrame:
    """Earliest delivery of every line in `batch`, with the cells needed to score it."""
    carried = delivery_columns(batch)
    first = batch.groupBy(*LINE_KEY).agg(F.min_by(F.struct(*carried), "received_at").alias("_r"))
    return first.select(*LINE_KEY, *[F.col(f"_r.{c}").alias(c) for c in carried])


def count_rows(lines: DataFrame, model: DetectorModel, lateness: dt.timedelta) -> DataFrame:
    """Log rows of first deliveries: validity, lateness and the anomaly flag."""
    typed = typed_deliveries(lines)
    valid = add_calendar(typed.where(F.col("ts").isNotNull()))
    scored = detect_anomalies(valid, model)
    limit_us = int(lateness.total_seconds() * 1_000_000)
    counted = scored.select(
        *LINE_KEY, "received_at", "station_id", F.to_date("ts").alias("day"), F.lit(True).alias("valid"),
        (micros_between("ts", "received_at") > F.lit(limit_us)).alias("late"), "is_anomaly",
    )
    invalid = typed.where(F.col("ts").isNull()).select(*LINE_KEY, "received_at", "station_id", F.lit(False).alias("valid"))
    return counted.unionByName(invalid, allowMissingColumns=True).select(*COUNT_LOG_SCHEMA.fieldNames())


def start_daily_count_stream(
    spark: SparkSession,
    landing_dir: str,
    model: DetectorModel,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: dt.timedelta = dt.timedelta(hours=48),
    files_per_batch: int = 50,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Start the daily-count stream; returns the StreamingQuery. The log is compacted after every `compact_every` batches."""
    log = BatchLog(f"{sink_dir}/log", COUNT_LOG_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(count_rows(first_deliveries(batch), model, lateness), batch_id)
        if (batch_id + 1) % compact_every == 0:
            log.compact(spark, earliest_per_line)

    landed = landed_stream(spark, landing_dir, files_per_batch)
    require_features(landed, model)
    writer = landed.writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def earliest_per_line(log_rows: DataFrame) -> DataFrame:
    """Per line the logged row of its earliest delivery."""
    others = [c for c in log_rows.columns if c not in LINE_KEY]
    first = log_rows.groupBy(*LINE_KEY).agg(F.min_by(F.struct(*others), "received_at").alias("_r"))
    return first.select(*LINE_KEY, *[F.col(f"_r.{c}").alias(c) for c in others])


def daily_counts(log_rows: DataFrame) -> DataFrame:
    """Counts per station and day from logged first deliveries (earliest over all batches)."""
    rows = earliest_per_line(log_rows).where(F.col("valid"))
    counts = rows.groupBy("station_id", "day").agg(
        F.count_if(~F.col("late")).alias("n_rows"),
        F.count_if(~F.col("late") & (F.col("is_anomaly") == 1)).alias("n_anomalies"),
        F.count_if(F.col("late")).alias("n_late_dropped"),
    )
    return counts.where(F.col("n_rows") > 0)


def daily_count_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    return daily_counts(BatchLog(f"{sink_dir}/log", COUNT_LOG_SCHEMA).read(spark))


def compact(spark: SparkSession, sink_dir: str, out_dir: str) -> DataFrame:
    """Write the current daily counts as a plain table in a new folder (for readers that need no merge)."""
    daily_count_view(spark, sink_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
