"""Streaming ingestion of workbook uploads.

Uploads are read as a stream of binary files, oldest first; the checkpoint's
file log makes each file part of exactly one committed batch, so a file is
decoded once even across restarts.  Each batch writes its readings and its
quarantined files to its own log folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.schema import WORKBOOK_SCHEMA
from sensorlens.sources.workbooks import DECODED_SCHEMA, decode_workbooks
from sensorlens.streaming.batch_log import BatchLog

# Columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_workbook_stream(
    spark: SparkSession, upload_dir: str, sink_dir: str, checkpoint_dir: str, files_per_batch: int = 16, available_now: bool = True
):
    """Start the upload stream over `upload_dir` (.xlsx and .zip files); returns the StreamingQuery."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .load(upload_dir)
    )
    return start_decoding_stream(files, sink_dir, checkpoint_dir, available_now)


def start_decoding_stream(files: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Decode a stream of workbooks, rows of `path` and `content`; returns the StreamingQuery."""
    log = BatchLog(f"{sink_dir}/log", DECODED_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(decode_workbooks(batch.select("path", "content")), batch_id)

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def workbook_view(spark: SparkSession, sink_dir: str, base: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) decoded so far; `base` is stripped from paths to give upload-relative paths."""
    rows = BatchLog(f"{sink_dir}/log", DECODED_SCHEMA).read(spark)
    if base:
        rows = rows.withColumn("path", F.regexp_replace("path", "^.*?" + re.escape(base.rstrip("/")) + "/", ""))
    readings = rows.where(F.col("error").isNull()).select(*WORKBOOK_SCHEMA.fieldNames())
    quarantine = rows.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return readings, quarantine

