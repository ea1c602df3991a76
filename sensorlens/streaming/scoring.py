"""Streaming scoring of landed lines into an upserted scored table.

Each micro-batch keeps the latest delivery of every line it holds, cleans and
scores it with the stored model, and appends the result to a batch log: a
row per line, with `received_at` and a `valid` flag (a line whose latest
delivery has no valid timestamp is a deletion).  The scored table is the log
read back keeping, per (source_file, line_no), the delivery with the latest
`received_at`, and dropping deletions.  Deliveries may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.operators.cleaning import add_calendar, current_lines, delivery_columns, typed_deliveries
from sensorlens.operators.detector import detect_anomalies
from sensorlens.operators.features import require_columns
from sensorlens.schema import LANDED_SCHEMA, LINE_KEY, SCORED_COLUMNS, SENSOR_CELLS
from sensorlens.sources.folders import has_files
from sensorlens.sources.model_store import DetectorModel
from sensorlens.streaming.batch_log import COMPACT_EVERY, BatchLog


def _scored_log_schema() -> T.StructType:
    fields = {
        "source_file": T.StringType(), "line_no": T.IntegerType(), "station_id": T.LongType(), "unit_id": T.LongType(),
        "ts": T.TimestampNTZType(), "hour": T.IntegerType(), "dayofweek": T.IntegerType(), "month": T.IntegerType(),
        "is_anomaly": T.IntegerType(), "label": T.StringType(),
    }
    out = []
    for c in SCORED_COLUMNS:
        out.append(T.StructField(c, fields.get(c, T.DoubleType())))
    return T.StructType(out + [T.StructField("received_at", T.TimestampNTZType()), T.StructField("valid", T.BooleanType())])


SCORED_LOG_SCHEMA = _scored_log_schema()


def score_deliveries(lines: DataFrame, model: DetectorModel) -> DataFrame:
    """Scored rows of current `lines` plus deletion rows for lines without a valid timestamp.

    Both come from one pass. A deletion has its key, `received_at` and `valid` only.
    """
    scored = detect_anomalies(add_calendar(typed_deliveries(lines)), model).withColumn("valid", F.col("ts").isNotNull())
    always = (*LINE_KEY, "received_at", "valid")
    return scored.select(*[c if c in always else F.when(F.col("valid"), F.col(c)).alias(c) for c in SCORED_LOG_SCHEMA.fieldNames()])


def latest_per_line(log_rows: DataFrame) -> DataFrame:
    """Per line the row of the latest delivery, deletions included."""
    others = [c for c in log_rows.columns if c not in LINE_KEY]
    latest = log_rows.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*others), "received_at").alias("_r"))
    return latest.select(*LINE_KEY, *[F.col(f"_r.{c}").alias(c) for c in others])


def latest_valid(log_rows: DataFrame, columns=SCORED_COLUMNS) -> DataFrame:
    """Per line the row of the latest delivery; lines whose latest delivery is a deletion are dropped."""
    return latest_per_line(log_rows).where(F.col("valid")).select(*columns)


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 50) -> DataFrame:
    """Landed-line files of a folder as a stream, oldest files first, with the all-text schema.

    Columns that the files already there lack stay absent, as in a batch read.
    """
    schema = LANDED_SCHEMA
    if has_files(spark, landing_dir):
        present = spark.read.option("recursiveFileLookup", "true").parquet(landing_dir).columns
        schema = T.StructType([f for f in LANDED_SCHEMA if f.name in present])
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def require_features(landed: DataFrame, model: DetectorModel) -> None:
    """Fail, naming them, when landed lines lack the cells of model features."""
    require_columns(landed.selectExpr(*[f"`{cell}` AS {name}" for name, cell in SENSOR_CELLS.items() if cell in landed.columns]), model.features)


def start_scoring_stream(
    spark: SparkSession,
    landing_dir: str,
    model: DetectorModel,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 50,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Start the scoring stream; returns the StreamingQuery. The log is compacted after every `compact_every` batches.

    The checkpoint records which files each batch consumed, so a restarted
    query resumes after the last committed batch; a batch that ran but did not
    commit runs again and replaces its own log folder.
    """
    log = BatchLog(f"{sink_dir}/log", SCORED_LOG_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = current_lines(batch, columns=delivery_columns(batch))
        log.write(score_deliveries(lines, model), batch_id)
        if (batch_id + 1) % compact_every == 0:
            log.compact(spark, latest_per_line)

    landed = landed_stream(spark, landing_dir, files_per_batch)
    require_features(landed, model)
    writer = landed.writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def scored_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The upserted scored table: latest valid delivery of every line seen so far."""
    return latest_valid(BatchLog(f"{sink_dir}/log", SCORED_LOG_SCHEMA).read(spark))


def compact(spark: SparkSession, sink_dir: str, out_dir: str) -> DataFrame:
    """Write the current scored table as a plain table in a new folder (for readers that need no merge)."""
    scored_view(spark, sink_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
