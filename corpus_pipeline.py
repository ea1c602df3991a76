"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. All but the last keep
the columns of `documents`. Every stage's result is written as Parquet and read again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.bpe import encode_documents, read_definition
from sensorlens.llm.decontaminate import drop_leaked_documents
from sensorlens.llm.quality import keep_good_documents
from sensorlens.llm.repeats import remove_repeats
from sensorlens.llm.simhash import keep_one_of_each
from sensorlens.session import new_run_dir
from sensorlens.sources.tables import read_table


def with_lengths(docs: DataFrame) -> DataFrame:
    """n_chars brought up to date with the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents, null and empty texts included, and boilerplate lines."""
    return with_lengths(keep_good_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component, the one with the smallest id; repeated rows are duplicates."""
    return keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds, and drop documents of which nothing is left."""
    names = [f"column{i}" for i in range(len(docs.columns))]  # so that the counts replace no column of the documents
    doc_id, text = (names[docs.columns.index(c)] for c in ("doc_id", "text"))
    shortened = remove_repeats(docs.toDF(*names), doc_id, text)
    left = shortened.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return with_lengths(left.select(*names).toDF(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark; null texts hold none."""
    return drop_leaked_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them; null texts have no tokens."""
    return encode_documents(docs, read_definition("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last one's written result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_run_dir(spark, stage.__name__)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
