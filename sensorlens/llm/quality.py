"""Quality rules: drop short or repetitive documents and documents made of boilerplate lines.

Boilerplate is found across documents. Lines are normalised (A-Z lower-cased,
white space collapsed) and hashed, and each host's documents are counted per
line. A line is frequent where more than `max_share` of one host's documents, and
more than `max_documents` of them, hold it. The share gives a page the same verdict
on hosts of any size; the number keeps small hosts from being judged by a few
documents, and decides below `max_documents / max_share` of them. A frequent line is
boilerplate if most of its documents also differ in what they hold besides frequent
lines, or in all of their lines where they hold nothing else. The second condition spares the lines of a page that was merely copied many
times: its copies are left to deduplication, which keeps one of them. Documents that
lose more than `max_removed` of their words with boilerplate are rejected; the others lose
these lines.

Null texts count as empty, null hosts as one host. Repeated rows and repeated
ids are judged row by row. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.words import LOWER, SPACES, Words, mix, ordered_hashes, slices, span_hashes, split_words, window_hashes
from sensorlens.session import new_run_dir
from sensorlens.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_DOCUMENTS = 20
MAX_SHARE = 0.01
MAX_REMOVED = 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = "lines array<long>, line_words array<int>"


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text: words inside windows of REPEAT_WINDOW words that occur twice or more in it."""
    owner = words.text_of_word()
    at = np.flatnonzero(words.window_starts(REPEAT_WINDOW))
    keys = window_hashes(hashes, REPEAT_WINDOW)[at] ^ mix(owner[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + REPEAT_WINDOW + 1, np.int64)
    edges[at[repeated]] += 1
    edges[at[repeated] + REPEAT_WINDOW] -= 1
    covered = np.cumsum(edges)[: len(hashes)] > 0
    return np.bincount(owner[covered], minlength=len(words.counts))


def measure_texts(texts: pa.Array) -> dict[str, pa.Array]:
    """The measures and normalised line hashes of each text."""
    words = split_words(texts)
    n, data = len(words.counts), words.data
    begins = words.offsets[:-1]
    in_words = ((data & 0xC0) != 0x80) & ~SPACES[data]
    ends = np.flatnonzero(data == 0x0A)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text_of_line = np.searchsorted(words.offsets, starts, "right") - 1
    first_word = np.append(np.searchsorted(words.starts, starts), len(words.starts))
    line_words = np.diff(first_word)
    filled = line_words > 0
    salt = mix(text_of_line.astype(np.uint64) + np.uint64(1))
    exact = np.unique((span_hashes(data, starts, ends) ^ salt)[filled], return_index=True)[1]
    distinct = np.bincount(text_of_line[filled][exact], minlength=n)

    lowered = split_words(texts, LOWER).hashes()
    normal = ordered_hashes(lowered, first_word)
    _, where, place = np.unique((normal ^ salt)[filled], return_index=True, return_inverse=True)
    kept = np.flatnonzero(filled)[where]
    totals = np.bincount(place, weights=line_words[filled], minlength=len(where)).astype(np.int32)
    order = np.argsort(text_of_line[kept], kind="stable")
    kept, totals = kept[order], totals[order]
    bounds = np.searchsorted(text_of_line[kept], np.arange(n + 1)).astype(np.int32)
    values = normal[kept].view(np.int64)
    return {
        "n_words": pa.array(words.counts),
        "word_chars": pa.array(np.add.reduceat(in_words, begins, dtype=np.int64)),
        "n_symbols": pa.array(np.add.reduceat(SYMBOLS[data], begins, dtype=np.int64)),
        "n_dup_lines": pa.array(np.bincount(text_of_line[filled], minlength=n) - distinct),
        "n_repeat_words": pa.array(_repeated_words(words, words.hashes())),
        "lines": pa.ListArray.from_arrays(bounds, values),
        "line_words": pa.ListArray.from_arrays(bounds, totals),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            columns = {"id": part.column("id"), "host": part.column("host"), "text_hash": part.column("text_hash")}
            yield pa.RecordBatch.from_pydict(columns | measure_texts(part.column("text")))


def judge_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    max_documents: int = MAX_DOCUMENTS,
    max_share: float = MAX_SHARE,
    max_removed: float = MAX_REMOVED,
) -> DataFrame:
    """One row per document: id, text_hash, its measures, removed_words and removed_lines, base_failed and kept.

    removed_lines holds the hashes of the boilerplate lines that `without_lines` takes out.

    The measures and the frequent lines are written once to the session's work folder, without the texts.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.col(host_column).cast("string").alias("host"),
        F.xxhash64(text_column).alias("text_hash"),
        F.col(text_column).cast("string").alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    path = new_run_dir(spark, "line_measures")
    measured = rows.mapInArrow(_measure, f"id {id_type}, host string, text_hash long, {MEASURES}, {LINES}")
    measured.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    measured = spark.read.parquet(path)

    lines = measured.select(
        "row",
        F.coalesce("host", F.lit("")).alias("host"),
        F.aggregate("lines", F.lit(0).cast("long"), lambda x, line: x.bitwiseXOR(line)).alias("all_lines"),
        F.explode(F.arrays_zip("lines", "line_words")).alias("line"),
    ).select("row", "host", "all_lines", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words"))
    hosts = measured.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(F.count("*").alias("host_documents"))
    # Written, so that Spark sees its size: a line that most documents hold is then joined where they are.
    path = new_run_dir(spark, "frequent_lines")
    (
        lines.groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > max_documents)
        .join(hosts, "host")
        .where(F.col("documents") > max_share * F.col("host_documents"))
        .select("host", "line")
        .write.parquet(path)
    )
    frequent = spark.read.parquet(path)
    # a document's lines are distinct, so this leaves the combined hash of those that are not frequent
    own_lines = F.coalesce(F.nullif(F.col("all_lines").bitwiseXOR(F.bit_xor("line")), F.lit(0)), "all_lines")
    path = new_run_dir(spark, "documents_with_frequent_lines")
    lines.join(frequent, ["host", "line"]).groupBy("row", "host", "all_lines").agg(
        own_lines.alias("own_lines"), F.collect_list(F.struct("line", "words")).alias("frequent")
    ).drop("all_lines").write.parquet(path)
    held = spark.read.parquet(path).select("row", "host", "own_lines", F.inline("frequent"))
    boilerplate = (
        held.groupBy("host", "line", "own_lines")
        .agg(F.count("*").alias("documents"))
        .groupBy("host", "line")
        .agg(F.sum("documents").alias("documents"), F.count("*").alias("unlike"))
        .where(2 * F.col("unlike") > F.col("documents"))
        .select("host", "line")
    )
    removed = (
        held.join(boilerplate, ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines"))
    )
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    depleted = F.col("removed_words") > max_removed * F.col("n_words")
    return (
        measured.drop("lines", "line_words", "host")
        .join(removed, "row", "left")
        .drop("row")
        .fillna(0, ["removed_words"])
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
    )


def without_lines(text: str, lines: set[int]) -> str:
    """The text without the lines of these hashes, which are those of `measure_texts`."""
    words = split_words(pa.array([text], pa.string()), LOWER)
    ends = np.flatnonzero(words.data == 0x0A)
    bounds = np.append(0, np.searchsorted(words.starts, ends))
    hashes = ordered_hashes(words.hashes(), bounds).view(np.int64).tolist()
    return "\n".join([line for line, code in zip(text.split("\n"), hashes, strict=True) if code not in lines])


def keep_good_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **rules) -> DataFrame:
    """The documents that pass `judge_documents`, with all their columns and without their boilerplate lines.

    Rows with equal ids and texts pass or fail together. Null texts fail, as they have no words.
    """
    verdict = judge_documents(documents, id_column, text_column, **rules).where(~F.col("kept") | (F.col("removed_words") > 0))
    path = new_run_dir(documents.sparkSession, "documents_to_change")  # written, so that Spark sees its size
    verdict.groupBy("id", "text_hash").agg(
        F.bool_and("kept").alias("kept"), F.array_distinct(F.flatten(F.collect_list("removed_lines"))).alias("lines")
    ).write.parquet(path)
    changed = documents.sparkSession.read.parquet(path)

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_lines(t, set(x)) for t, x in zip(texts, lines, strict=True)], dtype=object)

    text = F.col("row")[text_column]
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("own_id"), F.xxhash64(text_column).alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    left = rows.join(changed, same, "left").where(F.coalesce("kept", F.lit(True)))
    shortened = shorten(F.when(F.col("kept"), text), "lines")  # texts that stay whole do not pass through Python
    return left.select(F.col("row").withField(f"`{text_column}`", F.coalesce(shortened, text)).alias("row")).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document of the folder, with the measures it rests on."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )
