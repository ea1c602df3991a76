"""Jobs over landed lines and clean readings: cleaning steps, ingestion and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.parsing import landed_timestamp
from sensorlens.operators import cleaning, delivery, reports, stations
from sensorlens.plans.common import clean, landed, stable_dir
from sensorlens.schema import CLEAN_COLUMNS, LINE_KEY, SENSOR_CELLS, SENSORS, WHITELIST
from sensorlens.session import new_run_dir
from sensorlens.sources.folders import new_attempt_name, newest_committed
from sensorlens.sources.logger_csv import logger_lines, logger_quarantine
from sensorlens.sources.tables import read_stations, read_table


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery of every landed line, all columns as landed, with its delivery count."""
    return cleaning.dedupe_deliveries(landed(spark, data_dir))


def select_whitelisted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines reduced to key, date, time and the seven whitelisted sensor cells."""
    lines = cleaning.current_lines(landed(spark, data_dir), columns=WHITELIST)
    return cleaning.select_whitelisted(lines)


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current whitelisted lines that hold at least one non-blank cell."""
    lines = cleaning.current_lines(landed(spark, data_dir), columns=WHITELIST)
    return cleaning.drop_empty_lines(cleaning.select_whitelisted(lines))


def build_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp of every current line (null when the date or time is invalid)."""
    lines = cleaning.current_lines(landed(spark, data_dir), columns=("date_text", "time_text"))
    return lines.select(*LINE_KEY, landed_timestamp("date_text", "time_text").alias("ts"))


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven sensors of every current line as numbers, with sentinel and junk as null."""
    lines = cleaning.current_lines(landed(spark, data_dir), columns=tuple(SENSOR_CELLS.values()))
    return cleaning.sentinel_to_null(lines)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly readings of the current landed lines."""
    return clean(spark, data_dir)


def add_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day of week (Monday 0) and month of every clean reading."""
    return cleaning.add_calendar(clean(spark, data_dir).select(*LINE_KEY, "ts"))


def drop_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with both co and nox present, as the co/nox charts plot them."""
    return cleaning.drop_missing(clean(spark, data_dir).select(*LINE_KEY, "ts", "co", "nox"), ["co", "nox"])


def compact_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings narrowed to 32-bit floats and one-byte calendar fields."""
    return cleaning.compact_types(clean(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines without a valid timestamp, with the reason."""
    return cleaning.quarantine_lines(cleaning.current_lines(landed(spark, data_dir)))


def write_clean_table(lines: DataFrame, out_dir: str) -> str:
    """Write clean readings of current `lines` partitioned by year and month, and their rejects.

    Each run writes a new version folder under `out_dir`; readers take the
    newest committed version, so rerunning on the same input gives the same
    table without doubled rows and without deleting the earlier version.
    """
    version = f"{out_dir.rstrip('/')}/{new_attempt_name('version')}"
    readings = cleaning.readings_from_lines(lines).withColumn("year", F.year("ts"))
    cleaning.quarantine_lines(lines).write.parquet(f"{version}/quarantine")
    (
        readings.hint("rebalance", "year", "month")
        .sortWithinPartitions("ts")
        .write.partitionBy("year", "month")
        .parquet(f"{version}/clean_readings")
    )
    return version


def read_clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    version = newest_committed(spark, out_dir, prefix="version", marker="clean_readings")
    if version is None:
        raise FileNotFoundError(f"no committed clean table under {out_dir}")
    t = spark.read.parquet(f"{version}/clean_readings")
    return t.select(*[F.col(c).cast("int").alias(c) if c == "month" else F.col(c) for c in CLEAN_COLUMNS])


def ingest_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingestion: declared schema, latest delivery per line, clean table plus quarantine.

    The landed table is read with its all-text schema; the clean table is
    written partitioned by year and month (so period queries prune files) and
    rejected lines go to a quarantine table with their reason.
    """
    out_dir = stable_dir(spark, "ingest_raw_readings", data_dir)
    write_clean_table(cleaning.current_lines(landed(spark, data_dir)), out_dir)
    return read_clean_table(spark, out_dir)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean readings and of numeric attributes."""
    return reports.dataset_profile(clean(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per station and sensor after cleaning."""
    return reports.missing_value_profile(clean(spark, data_dir))


def daily_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean, min and max of each sensor per station."""
    return reports.daily_station_means(clean(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every sensor pair over all clean readings (filters never apply)."""
    return reports.correlation_matrix(clean(spark, data_dir), SENSORS)


def station_catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station catalogue with normalised city and site-type keys and a service flag."""
    return stations.station_catalog(read_stations(spark, data_dir))


def orphan_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with clean readings but no catalogue row."""
    return stations.orphan_station_readings(clean(spark, data_dir), read_stations(spark, data_dir))


def colocated_unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly difference between each unit and the other units at its station, to find equipment that drifts."""
    return stations.colocated_unit_drift(clean(spark, data_dir))


def approx_station_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and fences of each sensor, per station and for the whole network."""
    return stations.approx_station_ranges(clean(spark, data_dir))


def ingest_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines of the delivered logger files; files without a usable header go to a quarantine table."""
    files = read_table(spark, data_dir, "logger_csv_files")
    out_dir = new_run_dir(spark, "ingest_logger_files")
    logger_quarantine(files).write.parquet(f"{out_dir}/quarantine")
    logger_lines(files).write.parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines")


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, lines, exact copies, re-deliveries and corrections."""
    return delivery.delivery_quality(landed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: share of lines first received more than a day after their hour."""
    raw = landed(spark, data_dir)
    lines = cleaning.current_lines(raw, columns=cleaning.READING_INPUTS, with_history=True)
    return delivery.late_arrivals(lines)
