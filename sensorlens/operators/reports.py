"""Aggregated reports over scored readings: the tables behind the dashboard's charts.

Every report is a hash aggregate with a partial (map-side) step, so only
per-task partial results cross the shuffle and a station holding a large
share of rows costs no more than others.  Statistics that need the whole
column (bins, fences) are computed first as tiny aggregates and joined back
as broadcasts whose size is the number of groups, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.numeric import round_half_even
from sensorlens.operators.features import long_values
from sensorlens.operators.quantiles import approx_quantiles, exact_quantiles
from sensorlens.schema import MONTH_NAMES, SENSORS


def _rate(num, den):
    return F.coalesce(F.try_divide(F.lit(100.0) * num, den), F.lit(0.0))


def anomaly_summary(df: DataFrame) -> DataFrame:
    """One row: n_rows, n_anomalies and rate_pct (0 when there are no rows)."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_anomaly") == 1).alias("n_anomalies"))
    return agg.select("n_rows", "n_anomalies", _rate(F.col("n_anomalies"), F.col("n_rows")).alias("rate_pct"))


def dataset_profile(df: DataFrame, attributes: Sequence[str] = (*SENSORS, "hour", "dayofweek", "month")) -> DataFrame:
    """Headline counts: readings and numeric attributes (sensors and calendar fields)."""
    numeric = [c for c in attributes if c in df.columns and isinstance(df.schema[c].dataType, T.NumericType)]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(numeric)).cast("int").alias("n_numeric_columns"))


def filter_domains(df: DataFrame) -> DataFrame:
    """Filter domains: first and last date, months present, score range to 3 decimals."""
    return df.agg(
        F.to_date(F.min("ts")).alias("first_date"),
        F.to_date(F.max("ts")).alias("last_date"),
        F.sort_array(F.collect_set(F.col("month").cast("int"))).alias("months"),
        round_half_even(F.min("anomaly_score"), 3).alias("min_score"),
        round_half_even(F.max("anomaly_score"), 3).alias("max_score"),
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Readings and share per class present, largest first, ties by label."""
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per class, so the unpartitioned window sees a handful of rows.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("label", "n", (F.col("n") / total).alias("share")).orderBy(F.desc("n"), "label")


def anomalies_by_month(df: DataFrame, names: Sequence[str] = MONTH_NAMES) -> DataFrame:
    """Anomalies, readings and rate (2 decimals) per month of year; years merge."""
    agg = df.groupBy("month").agg(
        F.count_if(F.col("is_anomaly") == 1).alias("n_anomalies"), F.count(F.lit(1)).alias("n_rows")
    )
    return agg.select(
        F.col("month").cast("int").alias("month"),
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("month").cast("int")).alias("month_name"),
        "n_anomalies",
        "n_rows",
        round_half_even(F.col("n_anomalies") * 100.0 / F.col("n_rows"), 2).alias("rate_pct"),
    ).orderBy("month")


def anomalies_by_hour(df: DataFrame) -> DataFrame:
    """Anomalies per hour of day; an hour with readings but no anomaly shows 0."""
    return (
        df.groupBy("hour")
        .agg(F.count_if(F.col("is_anomaly") == 1).alias("n_anomalies"))
        .select(F.col("hour").cast("int").alias("hour"), "n_anomalies")
        .orderBy("hour")
    )


def period_summary(df: DataFrame) -> DataFrame:
    return anomaly_summary(df)


def _bins(value, lo, hi, bins: int):
    raw = F.floor(F.lit(float(bins)) * (value - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def _binned(long: DataFrame, group: str, bins: int, stats_by: Sequence[str]) -> DataFrame:
    vals = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = vals.groupBy(*stats_by).agg(F.min("value").alias("lo_v"), F.max("value").alias("hi_v"))
    joined = vals.join(F.broadcast(stats), list(stats_by), "inner")
    counted = joined.groupBy(group, _bins(F.col("value"), F.col("lo_v"), F.col("hi_v"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.first("lo_v").alias("lo_v"), F.first("hi_v").alias("hi_v")
    )
    width = (F.col("hi_v") - F.col("lo_v")) / F.lit(float(bins))
    return counted.select(
        group,
        "bin",
        (F.col("lo_v") + F.col("bin") * width).alias("lo"),
        (F.col("lo_v") + (F.col("bin") + 1) * width).alias("hi"),
        "n",
    )


def sensor_histograms(df: DataFrame, cols: Sequence[str] = SENSORS, bins: int = 40) -> DataFrame:
    """Counts per equal-width bin over [min, max] of each sensor; the maximum goes in the last bin.

    Missing values are skipped and a sensor without values has no rows.  A
    constant sensor has one bin 0 with lo = hi.
    """
    present = [c for c in cols if c in df.columns]
    long = long_values(df, present)
    return _binned(long, "variable", bins, ["variable"]).orderBy("variable", "bin")


def score_histogram(df: DataFrame, bins: int = 60) -> DataFrame:
    """Anomaly-score counts per class on bins shared by both classes."""
    # Both classes share one range: every row carries the same constant key.
    long = df.select("label", F.col("anomaly_score").cast("double").alias("value"), F.lit(0).alias("_all"))
    stats = long.groupBy("_all").agg(F.min("value").alias("lo_v"), F.max("value").alias("hi_v"))
    joined = long.where(F.col("value").isNotNull()).join(F.broadcast(stats), "_all", "inner")
    counted = joined.groupBy("label", _bins(F.col("value"), F.col("lo_v"), F.col("hi_v"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.first("lo_v").alias("lo_v"), F.first("hi_v").alias("hi_v")
    )
    width = (F.col("hi_v") - F.col("lo_v")) / F.lit(float(bins))
    return counted.select(
        "label",
        "bin",
        (F.col("lo_v") + F.col("bin") * width).alias("lo"),
        (F.col("lo_v") + (F.col("bin") + 1) * width).alias("hi"),
        "n",
    ).orderBy("label", "bin")


def box_quartiles(df: DataFrame, col: str, by: str = "label") -> DataFrame:
    """Hazen quartiles of `col` per group: by, n, q1, median, q3 (nulls skipped)."""
    return exact_quantiles(df.select(by, col), col, [0.25, 0.5, 0.75], by=[by], method="hazen", names=["q1", "median", "q3"])


def _with_fences(quart: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quart.withColumns({"low_fence": F.col("q1") - 1.5 * iqr, "high_fence": F.col("q3") + 1.5 * iqr})


def box_stats(df: DataFrame, col: str = "co", by: str = "label") -> DataFrame:
    """Box-plot statistics per class: quartiles, whiskers and the number of outliers.

    Whiskers are the furthest values inside q1 - 1.5 iqr and q3 + 1.5 iqr.
    """
    fences = _with_fences(box_quartiles(df, col, by))
    v = F.col(col)
    inside = (v >= F.col("low_fence")) & (v <= F.col("high_fence"))
    joined = df.select(by, col).where(v.isNotNull()).join(fences, by, "inner")
    ends = joined.groupBy(by).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return fences.join(ends, by, "inner").select(
        by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    ).orderBy(by)


def box_outliers(df: DataFrame, col: str = "co", by: str = "label", keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Rows whose value lies strictly outside the box-plot fences of their own class."""
    fences = _with_fences(box_quartiles(df, col, by)).select(by, "low_fence", "high_fence")
    v = F.col(col)
    joined = df.select(*keep, by, col).where(v.isNotNull()).join(fences, by, "inner")
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return joined.select(*keep, by, col, side.alias("side")).where(F.col("side").isNotNull())


def correlation_matrix(df: DataFrame, cols: Sequence[str] = SENSORS) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Each row is expanded to one (pair, x, y) row per unordered pair and one
    small aggregate per pair computes the co-moments: a handful of aggregate
    functions in generated code rather than hundreds side by side, with the
    same partial aggregation before the shuffle.  corr is null when either
    column is constant on those rows or fewer than two rows remain.
    """
    cols = [c for c in cols if c in df.columns]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    expanded = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(cols[i]).cast("double").alias("x"), F.col(cols[j]).cast("double").alias("y"))
                    for i, j in pairs
                ]
            )
        )
    )
    moments = expanded.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    corr = F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    names = F.array(*[F.lit(c) for c in cols])
    both = moments.select(
        F.explode(
            F.array(
                F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
                F.struct(F.col("j").alias("a"), F.col("i").alias("b")),
            )
        ).alias("p"),
        F.col("n").cast("long").alias("n_pairs"),
        corr.alias("corr"),
    ).dropDuplicates(["p"])
    return both.select(
        F.element_at(names, F.col("p.a") + 1).alias("var_x"),
        F.element_at(names, F.col("p.b") + 1).alias("var_y"),
        "n_pairs",
        "corr",
    )


def _describe_base(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    long = long_values(df, cols).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "variable string, _pos int")
    return long, F.broadcast(names).join(moments, "variable", "left")


def describe_sensors(df: DataFrame, cols: Sequence[str] = SENSORS, digits: int = 3) -> DataFrame:
    """count, mean, sample std, min, exact linear quartiles and max per sensor, rounded half to even."""
    cols = [c for c in cols if c in df.columns]
    long, moments = _describe_base(df, cols)
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["variable"], names=["q25", "q50", "q75"]).drop("n")
    out = moments.join(quart, "variable", "left")
    def r(c: str):
        return round_half_even(F.col(c), digits).alias(c)

    return out.select(
        "variable", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        r("mean"), r("std"), r("min"), r("q25"), r("q50"), r("q75"), r("max"), "_pos",
    ).orderBy("_pos").drop("_pos")


def approx_describe_sensors(df: DataFrame, cols: Sequence[str] = SENSORS, accuracy: int = 10_000) -> DataFrame:
    """As describe_sensors, unrounded, with sketch quartiles (rank error <= count / accuracy)."""
    cols = [c for c in cols if c in df.columns]
    long, moments = _describe_base(df, cols)
    quart = approx_quantiles(long, "value", [0.25, 0.5, 0.75], by=["variable"], accuracy=accuracy, names=["q25", "q50", "q75"]).drop("n")
    out = moments.join(quart, "variable", "left")
    return out.select(
        "variable", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max", "_pos",
    ).orderBy("_pos").drop("_pos")


def approx_score_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of the anomaly score per class, rank error <= n / accuracy."""
    return approx_quantiles(df, "anomaly_score", [0.5, 0.9, 0.99], by=["label"], accuracy=accuracy, names=["p50", "p90", "p99"]).orderBy("label")


def hourly_sensor_profile(df: DataFrame, cols: Sequence[str] = SENSORS) -> DataFrame:
    """Mean of each sensor per hour of day and class (sensors with values only)."""
    long = long_values(df, cols, keep=["hour", "label"]).where(F.col("value").isNotNull())
    return (
        long.groupBy(F.col("hour").cast("int").alias("hour"), "label", "variable")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
        .orderBy("hour", "label", "variable")
    )


def daily_station_means(df: DataFrame, cols: Sequence[str] = SENSORS) -> DataFrame:
    """Daily count, mean, min and max of each sensor per station (units pooled)."""
    long = long_values(df.withColumn("day", F.to_date("ts")), cols, keep=["station_id", "day"])
    return long.where(F.col("value").isNotNull()).groupBy("station_id", "day", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )


def missing_value_profile(df: DataFrame, cols: Sequence[str] = SENSORS) -> DataFrame:
    """Share of missing values per station and sensor; all values of an absent column are missing."""
    df = df.withColumns({c: F.lit(None).cast("double") for c in cols if c not in df.columns})
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(c).isNull()).alias(f"miss_{c}") for c in cols]
    wide = df.groupBy("station_id").agg(*aggs)
    stacked = [F.struct(F.lit(c).alias("variable"), F.col(f"miss_{c}").alias("n_missing")) for c in cols]
    return wide.select("station_id", "n_rows", F.inline(F.array(*stacked))).select(
        "station_id", "variable", "n_rows", "n_missing", (F.col("n_missing") * 100.0 / F.col("n_rows")).alias("missing_pct")
    )


def anomalies_by_station_month(df: DataFrame) -> DataFrame:
    """Readings and anomalies per station and calendar month, years kept apart."""
    return df.groupBy("station_id", F.year("ts").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_anomaly") == 1).alias("n_anomalies")
    )


def sensor_time_series(df: DataFrame, sensor: str = "co") -> DataFrame:
    """One sensor in time order per unit, missing values dropped, anomalies marked."""
    return (
        df.where(F.col(sensor).isNotNull())
        .select("station_id", "unit_id", "ts", F.col(sensor).alias("value"), "is_anomaly", "source_file", "line_no")
        .orderBy("station_id", "unit_id", "ts", "source_file", "line_no")
    )


def pca_points(df: DataFrame) -> DataFrame:
    """Both principal components with class and score, for the scatter plot."""
    return df.where(F.col("pca_1").isNotNull() & F.col("pca_2").isNotNull()).select(
        "source_file", "line_no", "pca_1", "pca_2", "label", "anomaly_score"
    )


def anomaly_order() -> tuple:
    """Highest score first, ties by source_file then line_no."""
    return (F.desc("anomaly_score"), F.asc("source_file"), F.asc("line_no"))


def anomaly_table(df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """All flagged readings, highest score first (ties by key), formatted for display.

    The order uses the unrounded score; the time is shown as dd/MM/yyyy HH:mm
    and the score rounded to 4 decimals.
    """
    present = [s for s in sensors if s in df.columns]
    return (
        df.where(F.col("is_anomaly") == 1)
        .orderBy(*anomaly_order())
        .select(
            "source_file", "line_no", "station_id", "unit_id",
            F.date_format("ts", "dd/MM/yyyy HH:mm").alias("ts"),
            *present,
            round_half_even("anomaly_score", 4).alias("anomaly_score"),
        )
    )


def top_anomalies(df: DataFrame, n: int = 50, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """The n highest-scoring flagged readings, numbered 1..n (fewer if fewer are flagged).

    Planned as a per-task top-n and a merge, never a full sort.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    present = [s for s in sensors if s in df.columns]
    top = df.where(F.col("is_anomaly") == 1).orderBy(*anomaly_order()).limit(n)
    # The window runs over at most n rows, after the limit.
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*anomaly_order()))
    return top.select(
        rank.cast("int").alias("rank"),
        "source_file", "line_no", "station_id", "unit_id",
        F.date_format("ts", "dd/MM/yyyy HH:mm").alias("ts"),
        *present,
        round_half_even("anomaly_score", 4).alias("anomaly_score"),
    ).orderBy("rank")
