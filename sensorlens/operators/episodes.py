"""Anomaly episodes: runs of consecutive flagged hours of one sensor unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def anomaly_episodes(scored: DataFrame) -> DataFrame:
    """One row per maximal run of flagged hours, each exactly one hour after the previous.

    Hours are first collapsed per unit (a partial aggregate), so the window
    that numbers them holds at most one row per flagged hour of a unit: its
    size is bounded by the length of the period, not by the number of rows.
    """
    hours = (
        scored.groupBy("unit_id", "ts")
        .agg(
            F.max("is_anomaly").alias("flag"),
            F.min("station_id").alias("station_id"),
            F.max(F.when(F.col("is_anomaly") == 1, F.col("anomaly_score"))).alias("score"),
        )
        .where(F.col("flag") == 1)
    )
    in_order = Window.partitionBy("unit_id").orderBy("ts")
    follows = F.col("ts") == F.lag("ts").over(in_order) + F.expr("INTERVAL 1 HOUR")
    starts = hours.withColumn("_starts", F.when(follows, 0).otherwise(1))
    runs = starts.withColumn("_run", F.sum("_starts").over(in_order))
    return runs.groupBy("unit_id", "_run").agg(
        F.min("ts").alias("start_ts"),
        F.min("station_id").alias("station_id"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
        F.max("score").alias("max_score"),
    ).select("unit_id", "start_ts", "station_id", "end_ts", "n_hours", "max_score")
