"""Jobs over uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators.detector import detect_anomalies
from sensorlens.plans.common import stored_model
from sensorlens.schema import WORKBOOK_SCHEMA
from sensorlens.session import new_run_dir
from sensorlens.sources import workbooks
from sensorlens.sources.tables import read_workbook_files


def decode_to_tables(spark: SparkSession, files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Decode workbooks once into a new folder, write readings and quarantine, and return both tables."""
    decoded = workbooks.decode_workbooks(files)
    decoded.write.parquet(f"{out_dir}/decoded")
    written = spark.read.parquet(f"{out_dir}/decoded")
    workbooks.workbook_quarantine(written).write.parquet(f"{out_dir}/quarantine")
    readings = workbooks.workbook_readings(written).select(*WORKBOOK_SCHEMA.fieldNames())
    return readings, spark.read.parquet(f"{out_dir}/quarantine")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings decoded from the uploaded workbooks (bad files quarantined with their path)."""
    readings, _ = decode_to_tables(spark, read_workbook_files(spark, data_dir), new_run_dir(spark, "ingest_workbooks"))
    return readings


def score_workbook_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook readings scored with the stored model, exactly as landed readings are."""
    readings = ingest_workbooks(spark, data_dir)
    return detect_anomalies(readings, stored_model(spark, data_dir))
