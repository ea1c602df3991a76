"""Sharding: a random order of all records, cut into shards whose row counts differ by one at most.

Two passes, in Spark expressions only. The first scatters the records by a seeded
hash into buckets that fit in memory. The second shuffles each bucket with Spark's
array shuffle, a Fisher-Yates shuffle, and writes it. Buckets follow one another, so
a record's place is its bucket's first place plus its place in the bucket, and the
shards are equal ranges of places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.session import new_run_dir
from sensorlens.sources.tables import read_table

SHARDS = 8
SEED = 20240817
#: Bytes of text in a bucket, about.
BUCKET_BYTES = 1 << 23


def shuffle_into_shards(
    records: DataFrame,
    n_shards: int = SHARDS,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """All records in a struct `record`, with shard (from 0) and slot (from 0 in each shard).

    Nulls are records like others and repeated rows stay. Fewer records than shards leave
    shards empty. Records that share an id and a text share a bucket.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)) + 64
    total = records.agg(F.count("*").alias("rows"), F.sum(size).alias("bytes")).first()
    n_buckets = (total["bytes"] or 0) // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), F.lit(n_buckets))
    scattered = records.select(bucket.alias("bucket"), F.struct("*").alias("record"))
    buckets = scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("held"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        records.groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("rows"))
        .select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    )
    place, rows = F.col("first") + F.col("at"), F.lit(max(total["rows"], 1))
    shard = F.expr(f"(first + at) * {n_shards} div {max(total['rows'], 1)}")
    return (
        buckets.join(first, "bucket")
        .select("first", F.posexplode(F.shuffle("held", seed)).alias("at", "record"))
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", place - F.ceil(F.col("shard") * rows / n_shards))
        .select("record", "shard", "slot")
    )


def write_shards(records: DataFrame, path: str, **settings) -> DataFrame:
    """Write the shuffled records to `path`, a folder for each shard, and return them as read back.

    Columns of the records named shard or slot give way to the new ones.
    """
    sharded = shuffle_into_shards(records.drop("shard", "slot"), **settings)
    sharded.select("record.*", "shard", "slot").write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(
        sharded.select("record.*", "slot", "shard").schema
    ).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the folder, read back from the written shards."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return write_shards(documents, new_run_dir(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
