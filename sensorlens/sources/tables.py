"""Readers for the tables of a data folder (`<data_dir>/<name>.parquet`).

Landed lines are read with their declared all-text schema rather than an
inferred one, so a column that a logger fills with junk never changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlens.schema import LANDED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed logger lines with every cell as text; declared columns that the files lack stay absent."""
    path = table_path(data_dir, "raw_readings")
    present = set(spark.read.parquet(path).columns)
    return spark.read.schema(StructType([f for f in LANDED_SCHEMA.fields if f.name in present])).parquet(path)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded workbooks as a binary-file listing: path, modification_time, length, content."""
    return read_table(spark, data_dir, "workbook_files")
