"""The dashboard's tables over scored readings: filters, summaries, charts and exports."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators import episodes, filters, reports, stations
from sensorlens.operators.cleaning import clean_readings
from sensorlens.operators.detector import detect_anomalies
from sensorlens.plans.common import clean, landed, scored, stored_model
from sensorlens.schema import LINE_KEY
from sensorlens.session import new_run_dir
from sensorlens.sources.export import export_csv
from sensorlens.sources.tables import read_stations

FILTER_VIEW = (*LINE_KEY, "station_id", "unit_id", "ts", "label", "anomaly_score")


def filter_period(spark: SparkSession, data_dir: str, start: str = "2004-12-01", end: str = "2005-01-31") -> DataFrame:
    """Scored readings inside whole days from start to end, both included."""
    return scored(spark, data_dir).where(filters.in_period(start, end)).select(*FILTER_VIEW)


def filter_labels(spark: SparkSession, data_dir: str, labels: tuple[str, ...] = ("normal",)) -> DataFrame:
    """Scored readings whose class is in the list (an empty list keeps nothing)."""
    return scored(spark, data_dir).where(filters.in_labels(labels)).select(*FILTER_VIEW)


def filter_months(spark: SparkSession, data_dir: str, months: tuple[int, ...] = (12, 1, 2, 3)) -> DataFrame:
    """Scored readings whose month of year is in the set, across years."""
    return scored(spark, data_dir).where(filters.in_months(months)).select(*FILTER_VIEW)


def filter_hours(spark: SparkSession, data_dir: str, lo: int = 7, hi: int = 9) -> DataFrame:
    """Scored readings whose hour lies in [lo, hi], without wrapping past midnight."""
    return scored(spark, data_dir).where(filters.in_hours(lo, hi)).select(*FILTER_VIEW)


def filter_min_score(spark: SparkSession, data_dir: str, x: float = -0.05) -> DataFrame:
    """Scored readings with anomaly_score >= x."""
    return scored(spark, data_dir).where(filters.score_at_least(x)).select(*FILTER_VIEW)


def filter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All filters at once: June 2004 to January 2005, both classes, months 1, 6, 7, 8, hours 6-20, score >= -0.1."""
    view = filters.filter_readings(
        scored(spark, data_dir),
        period=("2004-06-01", "2005-01-31"),
        labels=["normal", "anomalous"],
        months={1, 6, 7, 8},
        hours=(6, 20),
        min_score=-0.1,
    )
    return view.select(*FILTER_VIEW)


def anomalies_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings flagged as anomalous."""
    return filters.anomalies_only(scored(spark, data_dir)).select(*FILTER_VIEW)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date, months present and score range that the filters offer."""
    return reports.filter_domains(scored(spark, data_dir))


def period_summary(spark: SparkSession, data_dir: str, start: str = "2004-11-01", end: str = "2005-02-28") -> DataFrame:
    """Readings, anomalies and rate inside a period (rate 0 when nothing matches)."""
    return reports.period_summary(scored(spark, data_dir).where(filters.in_period(start, end)))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, anomalies and rate over the whole scored table."""
    return reports.anomaly_summary(scored(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and share per class, largest first."""
    return reports.class_distribution(scored(spark, data_dir))


def sensor_histograms(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histogram of each sensor."""
    return reports.sensor_histograms(scored(spark, data_dir), bins=bins)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Anomaly-score histogram per class on shared bins."""
    return reports.score_histogram(scored(spark, data_dir), bins=bins)


def box_stats(spark: SparkSession, data_dir: str, sensor: str = "co") -> DataFrame:
    """Box-plot statistics of a sensor per class."""
    return reports.box_stats(scored(spark, data_dir), sensor)


def box_outliers(spark: SparkSession, data_dir: str, sensor: str = "co") -> DataFrame:
    """Readings beyond the box-plot fences of their own class."""
    return reports.box_outliers(scored(spark, data_dir), sensor)


def describe_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of each sensor with exact quartiles, to 3 decimals."""
    return reports.describe_sensors(scored(spark, data_dir))


def approx_describe_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of each sensor with sketch quartiles."""
    return reports.approx_describe_sensors(scored(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch percentiles of the anomaly score per class."""
    return reports.approx_score_quantiles(scored(spark, data_dir))


def anomalies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies, readings and rate per month of year (the flagship report)."""
    return reports.anomalies_by_month(scored(spark, data_dir))


def anomalies_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies per hour of day."""
    return reports.anomalies_by_hour(scored(spark, data_dir))


def hourly_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each sensor per hour of day and class."""
    return reports.hourly_sensor_profile(scored(spark, data_dir))


def anomalies_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and rate per station with catalogue details."""
    return stations.anomalies_by_station(scored(spark, data_dir), read_stations(spark, data_dir))


def anomalies_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per normalised city."""
    return stations.anomalies_by_city(scored(spark, data_dir), read_stations(spark, data_dir))


def corroborated_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged readings with the number of other stations of the city flagged at the same time."""
    return stations.corroborated_anomalies(scored(spark, data_dir), read_stations(spark, data_dir))


def anomalies_by_station_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and anomalies per station and calendar month."""
    return reports.anomalies_by_station_month(scored(spark, data_dir))


def sensor_time_series(spark: SparkSession, data_dir: str, sensor: str = "co") -> DataFrame:
    """One sensor in time order per unit with anomalies marked."""
    return reports.sensor_time_series(scored(spark, data_dir), sensor)


def pca_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components, class and score per reading."""
    return reports.pca_points(scored(spark, data_dir))


def anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flagged readings, highest score first, formatted for display."""
    return reports.anomaly_table(scored(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n highest-scoring flagged readings."""
    return reports.top_anomalies(scored(spark, data_dir), n)


def export_anomaly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole anomaly table as CSV files in score order; returns the table."""
    table = reports.anomaly_table(scored(spark, data_dir))
    export_csv(table, new_run_dir(spark, "export_anomaly_csv"))
    return table


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive flagged hours per sensor unit."""
    return episodes.anomaly_episodes(scored(spark, data_dir))


def _numbers(report: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Every number of a report as a row of report, item (the key's values), metric and value."""
    numbers = [c for c, kind in report.dtypes if c not in keys and kind != "string"]
    values = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numbers]
    item = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(F.array(*values)))


def filtered_reports(
    spark: SparkSession,
    data_dir: str,
    period: tuple[str, str] | None = ("2004-06-01", "2005-01-31"),
    labels: Sequence[str] | None = ("normal", "anomalous"),
    months: Collection[int] | None = (1, 6, 7, 8),
    hours: tuple[int, int] | None = (6, 20),
    min_score: float | None = -0.1,
) -> DataFrame:
    """The dashboard's reports over the readings that pass all filters; None turns a filter off.

    Writes one table per report and returns all their numbers, one per row.
    """
    view = filters.filter_readings(
        scored(spark, data_dir), period=period, labels=labels, months=months, hours=hours, min_score=min_score
    )
    made = {
        "anomaly_summary": (reports.anomaly_summary(view), []),
        "class_distribution": (reports.class_distribution(view), ["label"]),
        "sensor_histograms": (reports.sensor_histograms(view), ["variable", "bin"]),
        "box_stats": (reports.box_stats(view), ["label"]),
        "describe_sensors": (reports.describe_sensors(view), ["variable"]),
        "score_histogram": (reports.score_histogram(view), ["label", "bin"]),
        "anomalies_by_month": (reports.anomalies_by_month(view), ["month"]),
        "anomalies_by_hour": (reports.anomalies_by_hour(view), ["hour"]),
    }
    out = new_run_dir(spark, "filtered_reports")
    for name, (report, _) in made.items():
        report.write.parquet(f"{out}/{name}")
    return reduce(
        DataFrame.union, (_numbers(spark.read.parquet(f"{out}/{name}"), name, keys) for name, (_, keys) in made.items())
    )


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """From landed lines to the dashboard tables in one run.

    Cleans and scores every line once, writes the scored table, then writes the
    summary, class, hour and month tables from it.  Returns the month table.
    """
    out = new_run_dir(spark, "refresh_report_tables")
    fresh = detect_anomalies(clean_readings(landed(spark, data_dir)), stored_model(spark, data_dir))
    fresh.sortWithinPartitions("ts").write.parquet(f"{out}/scored_readings")
    table = spark.read.parquet(f"{out}/scored_readings")
    outputs = {
        "anomaly_summary": reports.anomaly_summary(table),
        "class_distribution": reports.class_distribution(table),
        "anomalies_by_hour": reports.anomalies_by_hour(table),
        "anomalies_by_month": reports.anomalies_by_month(table),
    }
    for name, df in outputs.items():
        df.coalesce(1).write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/anomalies_by_month").orderBy("month")
