"""Substring deduplication: remove passages that an earlier document already holds.

A passage is at least `min_words` consecutive words. Every suffix of every
document belongs to a suffix tree over words, split into subtrees by the first
words of the suffixes: one word where that is rare enough, more words where it
is not, so that each subtree fits in memory. Only nodes at a depth of
`min_words` or more matter, so a suffix enters its subtree under a 64-bit code
of its first `min_words` words, and equal codes meet in one deep internal node.
Runs of suffixes below such nodes are the maximal repeats.

Documents are dealt out in slices, ranges of ids. A slice enters each code
once, however often it occurs, so a passage that fills a third of all documents
adds one entry a slice. A subtree answers which codes an earlier slice has too;
within a slice the ids decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.llm.words import Words, mix, slices, split_words, window_hashes
from sensorlens.sources.tables import read_table

MIN_WORDS = 13
#: Words in a slice and suffixes in a subtree, about.
SLICE_WORDS = 1 << 20
SUBTREE_SUFFIXES = 1 << 22
#: Longest prefix that splits suffixes, and the finest share of them that is looked at.
MAX_PREFIX = 4
FINEST_SHARE = 1 / 4096


def count_prefixes(texts: DataFrame) -> tuple[int, dict[int, float]]:
    """The number of words, and the share of suffixes for each prefix that begins many of them.

    Prefixes under FINEST_SHARE in a piece of text are left out; they only serve to balance the subtrees.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = split_words(part.column("text")).hashes()
                codes, counts = [np.zeros(1, np.uint64)], [np.array([len(hashes)])]
                for size in range(1, MAX_PREFIX):
                    code, n = np.unique(window_hashes(hashes, size), return_counts=True)
                    many = n > FINEST_SHARE * len(hashes)
                    codes.append(code[many])
                    counts.append(n[many])
                yield pa.RecordBatch.from_pydict(
                    {"code": np.concatenate(codes).view(np.int64), "n": np.concatenate(counts)}
                )

    totals = texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    total = totals.where("code = 0").first()
    words = total["n"] if total else 0
    frequent = totals.where((F.col("code") != 0) & (F.col("n") > FINEST_SHARE * words)).collect()
    return words, {r["code"]: r["n"] / words for r in frequent}  # MAX_PREFIX / FINEST_SHARE entries at most


def suffix_codes(words: Words, min_words: int, n_subtrees: int, long_prefixes: np.ndarray):
    """(first word, code, subtree) of each suffix with `min_words` words or more."""
    hashes = words.hashes()
    at = np.flatnonzero(words.window_starts(min_words))
    prefix = hashes_at = window_hashes(hashes, 1)[at]
    for size in range(2, min(MAX_PREFIX, min_words) + 1):
        grows = np.isin(hashes_at, long_prefixes) & (prefix == hashes_at)
        hashes_at = window_hashes(hashes, size)[at]
        prefix = np.where(grows, hashes_at, prefix)
    return at, window_hashes(hashes, min_words)[at], (mix(prefix) % np.uint64(n_subtrees)).astype(np.int32)


def _entries(codes: np.ndarray, subtrees: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes by subtree, in a fixed order: (place of each one's first suffix, place of each suffix's code, ends)."""
    order = np.lexsort((codes, subtrees))
    new = np.append(True, codes[order[1:]] != codes[order[:-1]])[: len(order)]
    place = np.empty(len(codes), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place, subtrees[order[new]]


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """The documents without passages that a document with a smaller id holds too.

    Adds n_words and n_removed, the counts of words before and removed. A word goes if any
    `min_words` consecutive words around it, as they stand in the input, also stand in a
    document with a smaller id. It goes with the white space behind it; a text that loses
    nothing keeps every byte, and a null text stays null. Ids are whole numbers. A row
    without one counts as last; rows with equal ids do not remove from each other. Columns that
    were named n_words or n_removed before give way.
    """
    documents = documents.drop("n_words", "n_removed")
    first_id = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1))
    total, shares = count_prefixes(documents.select(F.col(text_column).cast("string").alias("text")))
    n_subtrees = total // SUBTREE_SUFFIXES + 1
    long_prefixes = np.array([c for c, s in shares.items() if 4 * s * n_subtrees > 1], np.int64).view(np.uint64)
    n_slices = total // SLICE_WORDS + 1
    ids = documents.select(first_id.cast("double").alias("id"))
    shares_of_ids = [i / n_slices for i in range(1, n_slices)]
    limits = np.unique(ids.approxQuantile("id", shares_of_ids, 0.2 / n_slices)) if n_slices > 1 else np.zeros(0)

    fields = documents.schema.fields
    text_at, id_at = (documents.columns.index(c) for c in (text_column, id_column))
    named = documents.toDF(*[f"c{i}" for i in range(len(fields))]).withColumn(
        "order_id", F.coalesce(F.col(f"c{id_at}").cast("long"), F.lit(2**63 - 1))
    )
    text_name = f"c{text_at}"
    sliced_schema = T.StructType([*named.schema.fields, T.StructField("slice", T.IntegerType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.searchsorted(limits, batch.column("order_id").to_numpy().astype(np.float64), "right")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(place.astype(np.int32))], [*batch.schema.names, "slice"]
            )

    def read(part: pa.Table):
        part = part.sort_by("order_id")
        words = split_words(part.column(text_name).combine_chunks())
        return part, words, *suffix_codes(words, min_words, n_subtrees, long_prefixes)

    def enter(part: pa.Table) -> pa.Table:
        _, _, _, codes, subtrees = read(part)
        first, _, subtree = _entries(codes, subtrees)
        bounds = np.searchsorted(subtree, np.arange(n_subtrees + 1))
        some = np.flatnonzero(np.diff(bounds))
        entered = codes[first]
        return pa.table(
            {
                "subtree": pa.array(some.astype(np.int32)),
                "slice": pa.array(np.full(len(some), part.column("slice")[0].as_py(), np.int32)),
                "codes": pa.array([entered[bounds[i] : bounds[i + 1]].tobytes() for i in some], pa.binary()),
            }
        )

    def grow(subtree: pa.Table) -> pa.Table:
        """For each slice of a subtree, a bit for each of its codes: whether an earlier slice has it."""
        subtree = subtree.sort_by("slice")
        parts = [np.frombuffer(x.as_py(), np.uint64) for x in subtree.column("codes")]
        codes = np.concatenate(parts)
        order = np.argsort(codes, kind="stable")
        earlier = np.zeros(len(codes), bool)
        earlier[order[1:]] = codes[order[1:]] == codes[order[:-1]]
        ends = np.cumsum([len(p) for p in parts])
        masks = [np.packbits(x).tobytes() for x in np.split(earlier, ends[:-1])]
        return pa.table(
            {"slice": subtree.column("slice"), "subtree": subtree.column("subtree"), "mask": pa.array(masks, pa.binary())}
        )

    out_fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
    out_schema = T.StructType([*out_fields, *(T.StructField(c, T.LongType()) for c in ("n_words", "n_removed"))])

    def cut(part: pa.Table, masks: pa.Table) -> pa.Table:
        part, words, at, codes, subtrees = read(part)
        first, place, subtree = _entries(codes, subtrees)
        earlier = np.zeros(len(first), bool)
        for row in masks.select(["subtree", "mask"]).to_pylist():
            a, b = np.searchsorted(subtree, [row["subtree"], row["subtree"] + 1])
            earlier[a:b] = np.unpackbits(np.frombuffer(row["mask"], np.uint8), count=b - a)
        ids = part.column("order_id").to_numpy()[words.text_of_word()[at]]
        repeated = earlier[place] | (ids > ids[first][place])
        edges = np.zeros(len(words.starts) + min_words + 1, np.int64)
        edges[at[repeated]] += 1
        edges[at[repeated] + min_words] -= 1
        gone = np.cumsum(edges)[: len(words.starts)] > 0
        removed = np.bincount(words.text_of_word()[gone], minlength=part.num_rows)

        texts = part.column(text_name).to_pylist()
        nexts = np.append(words.starts[1:], len(words.data))
        for i in np.flatnonzero(removed):
            a, b = words.first[i], words.first[i + 1]
            begin, end = words.offsets[i], words.offsets[i + 1] - 1
            stay = np.ones(end - begin, bool)
            changes = np.zeros(end - begin + 1, np.int32)
            lost = np.arange(a, b)[gone[a:b]]
            changes[words.starts[lost] - begin] += 1
            changes[np.minimum(nexts[lost], end) - begin] -= 1
            stay = np.cumsum(changes[:-1]) == 0
            texts[i] = words.data[begin:end][stay].tobytes().decode()
        columns = {f"c{i}": part.column(f"c{i}") for i in range(len(fields))}
        columns[text_name] = pa.array(texts, part.column(text_name).type)
        return pa.table(columns | {"n_words": pa.array(words.counts), "n_removed": pa.array(removed)})

    dealt = named.mapInArrow(deal, sliced_schema).repartition("slice")
    entered = dealt.groupBy("slice").applyInArrow(enter, "subtree int, slice int, codes binary")
    masks = entered.groupBy("subtree").applyInArrow(grow, "slice int, subtree int, mask binary")
    result = dealt.groupBy("slice").cogroup(masks.groupBy("slice")).applyInArrow(cut, out_schema)
    return result.toDF(*documents.columns, "n_words", "n_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words before and removed for every document of the folder, and a digest of the words that stay."""
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
