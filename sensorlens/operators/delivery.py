"""Landing quality: copies, re-deliveries, corrections and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.parsing import landed_timestamp
from sensorlens.functions.timing import micros_between
from sensorlens.schema import LINE_KEY


def delivery_quality(landed: DataFrame) -> DataFrame:
    """Per landed file: rows, lines, exact copies, re-delivered lines and corrected lines.

    Two aggregation levels (lines, files), each with a partial aggregate before its
    shuffle. A line keeps the set of its different deliveries, so exact copies collapse
    map-side, and a file holding a large share of rows never lands whole in one task.
    """
    delivery = [c for c in landed.columns if c not in LINE_KEY]
    content = [c for c in delivery if c != "received_at"]
    lines = landed.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_set(F.struct(*delivery)).alias("deliveries"),
        F.min("station_id").alias("station_id"),
    )
    received = F.array_compact(F.array_distinct(F.col("deliveries.received_at")))
    contents = F.array_distinct(F.transform("deliveries", lambda d: F.struct(*[d[c] for c in content])))
    per_line = lines.select(
        "source_file", "n_rows", "station_id",
        F.size("deliveries").alias("n_distinct"), F.size(received).alias("n_received"), F.size(contents).alias("n_content"),
    )
    return per_line.groupBy("source_file").agg(
        F.min("station_id").alias("station_id"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_exact_copies"),
        F.count_if(F.col("n_received") > 1).alias("n_redelivered"),
        F.count_if(F.col("n_content") > 1).alias("n_corrected"),
    )


def late_arrivals(lines_with_history: DataFrame) -> DataFrame:
    """Per station: lines, lines first received more than 24 h after their hour, and the largest delay.

    `lines_with_history` are current lines with `first_received_at`; the hour
    of a line is that of its current delivery, and lines without a valid
    timestamp are left out.
    """
    ts = landed_timestamp("date_text", "time_text")
    lines = lines_with_history.select("station_id", ts.alias("ts"), "first_received_at").where(F.col("ts").isNotNull())
    hours = micros_between("ts", "first_received_at") / F.lit(3_600_000_000.0)
    return lines.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(hours > 24).alias("n_late"),
        F.max(hours).alias("max_delay_hours"),
    ).select("station_id", "n_lines", "n_late", (F.col("n_late") * 100.0 / F.col("n_lines")).alias("late_pct"), "max_delay_hours")
