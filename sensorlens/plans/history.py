"""The network's whole history: landed lines, logger files and workbooks in one scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators.cleaning import READING_INPUTS, by_line, current_lines, typed_deliveries
from sensorlens.operators.detector import detect_anomalies
from sensorlens.operators.history import merge_sources
from sensorlens.plans.common import landed, stored_model
from sensorlens.plans.workbooks import decode_to_tables
from sensorlens.session import new_run_dir
from sensorlens.sources.logger_csv import logger_lines, logger_quarantine, path_id
from sensorlens.sources.tables import read_table, read_workbook_files


def received_workbook_readings(readings: DataFrame, files: DataFrame) -> DataFrame:
    """Workbook readings with the station, unit and time of upload of their file; a file listed twice counts once."""
    uploads = files.groupBy("path").agg(F.max(F.col("modification_time").cast("timestamp_ntz")).alias("received_at"))
    return (
        readings.dropDuplicates(["path", "row_number"])
        .join(uploads, "path")
        .withColumns({c: path_id(c) for c in ("station_id", "unit_id")})
        .withColumnsRenamed({"path": "source_file", "row_number": "line_no"})
    )


def network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per unit and time over all sources, scored with the stored model.

    Writes the scored table and, beside it, a quarantine with the path of every file that cannot be read.
    """
    out_dir = new_run_dir(spark, "network_history")
    logger_files, workbook_files = read_table(spark, data_dir, "logger_csv_files"), read_workbook_files(spark, data_dir)
    workbook_readings, damaged = decode_to_tables(spark, workbook_files, f"{out_dir}/workbooks")
    damaged.unionByName(logger_quarantine(logger_files)).write.parquet(f"{out_dir}/quarantine")

    lines = {"landed": landed(spark, data_dir), "logger": logger_lines(logger_files)}
    sources = {name: typed_deliveries(current_lines(by_line(df), columns=READING_INPUTS)) for name, df in lines.items()}
    sources["workbook"] = received_workbook_readings(workbook_readings, workbook_files)
    history = merge_sources(sources)
    scored = detect_anomalies(history, stored_model(spark, data_dir))
    scored.select(*history.columns, "anomaly_score", "is_anomaly").write.parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")
