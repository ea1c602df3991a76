"""SimHash near-duplicates: fingerprints of word shingles, linked where few bits differ.

A fingerprint has a bit set where over half of the text's shingle hashes have
it set. All pairs of fingerprints within a bit distance are found through an
index in Gray order: sorted by Gray rank, neighbours share most bits, so the
bits common to a run of fingerprints are kept once, in a node above them, and
nodes are grouped in the same way further up. A search adds up the bits in
which it differs from the nodes on its way down and leaves out a whole group
once the sum is too large.

The top of the index is a table of cells, ranges of equally many distinct
fingerprints. Its size has a fixed bound, so every task can hold it. A
fingerprint is sent to the cells that it can have partners in, and each cell
finishes the search for its visitors. Equal fingerprints count once, so a text
with any number of copies is a single entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.components import connected_components
from sensorlens.llm.words import LOWER, SPACES, slices, split_words
from sensorlens.session import new_run_dir
from sensorlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Distinct fingerprints in a cell, until there are MAX_CELLS; then cells grow.
CELL_SIZE = 1 << 14
MAX_CELLS = 1 << 16
FAN_OUT = 8
#: Searches that go down the index together.
SEARCHES = 1 << 11


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit fingerprint for each text; zero for one without words."""
    words = split_words(texts, LOWER)
    counts, n = words.counts, len(words.counts)
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts] = 1
    edges[words.ends + 1] -= 1
    kept = np.cumsum(edges[:-1], dtype=np.int8) > 0
    joined = np.where(SPACES[words.data], np.uint8(0x20), words.data)[kept].tobytes()

    first = np.flatnonzero(words.window_starts(shingle_words))
    last = first + shingle_words - 1
    short = np.flatnonzero((counts > 0) & (counts < shingle_words))
    first = np.concatenate([first, words.first[short]])
    last = np.concatenate([last, words.first[short] + counts[short] - 1])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    begins, ends = starts[first].tolist(), (starts + sizes)[last].tolist()
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(
        b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(begins, ends, strict=True)]), ">u8"
    ).astype(np.uint64)

    shingles = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    return majority_bits(hashes, shingles) if n else np.zeros(0, np.uint64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits set in over half of each run of `counts[i]` hashes; zero for an empty run.

    Bits are counted in the eight bytes of a word at once, in groups of 255 so that no byte overflows.
    """
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return out
    groups = -(-counts[some] // 255)
    first_group = np.cumsum(groups) - groups
    first = np.cumsum(counts[some]) - counts[some]
    within = np.arange(groups.sum()) - np.repeat(first_group, groups)
    starts = np.repeat(first, groups) + 255 * within
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        by_group = lanes.astype("<u8").view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(by_group, first_group, axis=0, dtype=np.int64)
        set_bits = (2 * totals > counts[some, None]).astype(np.uint64)
        for byte in range(8):
            out[some] |= set_bits[:, byte] << np.uint64(8 * byte + bit)
    return out


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Patterns in Gray order under a tree of nodes, each holding the bits that all below it share.

    ones and zeros: the bits that are set, and those that are clear, in all fingerprints of each pattern.
    """

    def __init__(self, ones: np.ndarray, zeros: np.ndarray):
        self.levels = []
        while True:
            self.levels.append((ones, ones | zeros))
            if len(ones) <= FAN_OUT:
                break
            starts = np.arange(0, len(ones), FAN_OUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)

    def search(self, codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(code's place, pattern's place) wherever they differ in at most `max_bits` of the pattern's bits."""
        for at in range(0, len(codes), SEARCHES):
            part = codes[at : at + SEARCHES]
            top = len(self.levels[-1][0])
            who, node = np.repeat(np.arange(len(part)), top), np.tile(np.arange(top), len(part))
            differing = np.zeros(len(who), np.uint8)
            for level in range(len(self.levels) - 1, -1, -1):
                ones, known = self.levels[level]
                if level < len(self.levels) - 1:
                    who, differing = np.repeat(who, FAN_OUT), np.repeat(differing, FAN_OUT)
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    inside = node < len(ones)
                    who, node, differing = who[inside], node[inside], differing[inside]
                    new = known[node] & ~self.levels[level + 1][1][node // FAN_OUT]
                else:
                    new = known[node]
                differing = differing + np.bitwise_count((part[who] ^ ones[node]) & new)
                near = differing <= max_bits
                who, node, differing = who[near], node[near], differing[near]
            yield who + at, node


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; roots holds the smallest member of each one's set."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        np.minimum.at(roots, high[apart], low[apart])
        while not np.array_equal(up := roots[roots], roots):
            roots = up


def _link_cell(max_bits: int):
    """Links among the members of one cell and its visitors, as a star for each connected set."""

    def link(cell: pa.Table) -> pa.Table:
        lists = cell.column("fingerprints").combine_chunks()
        codes = lists.flatten().to_numpy().view(np.uint64)
        visits = np.repeat(cell.column("visits").to_numpy(), lists.value_lengths().to_numpy())
        codes = codes[np.lexsort((gray_rank(codes), visits))]
        members = len(codes) - int(np.count_nonzero(visits))
        roots = np.arange(len(codes))
        if members:
            index = GrayIndex(codes[:members], ~codes[:members])
            for who, member in index.search(codes, max_bits):
                roots = merge_roots(roots, who, member)
        tied = np.flatnonzero(roots != np.arange(len(codes)))
        return pa.table({"a": codes[tied].view(np.int64), "b": codes[roots[tied]].view(np.int64)})

    return link


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, component) for each distinct `fingerprint` within `max_bits` bits of another one."""
    spark = codes.sparkSession
    distinct = codes.select("fingerprint").distinct()
    total = distinct.count()
    rank = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    path = new_run_dir(spark, "fingerprint_cells")
    n_cells = min(MAX_CELLS, total // CELL_SIZE + 1)
    in_order = distinct.withColumn("rank", rank).repartitionByRange(n_cells, "rank")
    in_order.select("fingerprint", F.spark_partition_id().alias("cell")).write.parquet(path)
    members = spark.read.parquet(path)

    nodes = members.groupBy("cell").agg(
        F.bit_and("fingerprint").alias("ones"), F.bit_and(F.bitwise_not("fingerprint")).alias("zeros")
    )
    top = nodes.orderBy("cell").toPandas()  # MAX_CELLS rows at most
    cells, ones, zeros = (top[c].to_numpy() for c in ("cell", "ones", "zeros"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = GrayIndex(ones.view(np.uint64), zeros.view(np.uint64))
        for batch in (b for b in batches if b.num_rows):
            own, values = (batch.column(c).to_numpy() for c in ("cell", "fingerprint"))
            found = zip(*index.search(values.view(np.uint64), max_bits), strict=True)
            who, node = (np.concatenate(x) for x in found)
            later = cells[node] >= own[who]
            who, target = who[later], cells[node[later]]
            away = target != own[who]
            order = np.lexsort((away, target))
            who, target, away = who[order], target[order], away[order]
            new = np.append(True, (target[1:] != target[:-1]) | (away[1:] != away[:-1]))
            starts = np.flatnonzero(new)
            lists = pa.ListArray.from_arrays(np.append(starts, len(who)).astype(np.int32), values[who])
            yield pa.RecordBatch.from_pydict(
                {"cell": target[starts], "visits": away[starts].astype(np.int8), "fingerprints": lists}
            )

    visits = members.mapInArrow(visit, "cell int, visits byte, fingerprints array<long>")
    return connected_components(visits.groupBy("cell").applyInArrow(_link_cell(max_bits), "a long, b long"))


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, text_hash, fingerprint, component, component_id) per row.

    component is a fingerprint that tells components apart; component_id is the smallest id in it.

    Texts without words, null ones included, have fingerprint zero and are linked like others.
    Repeated rows stay. Rows without an id belong to a component but never name it, so a component_id can be null or shared.
    """
    spark = documents.sparkSession

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes = fingerprints(part.column("text"), shingle_words).view(np.int64)
                columns = {"id": part.column("id"), "text_hash": part.column("text_hash"), "fingerprint": codes}
                yield pa.RecordBatch.from_pydict(columns)

    rows = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.col(text_column).cast("string").alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    path = new_run_dir(spark, "fingerprints")
    rows.mapInArrow(sign, f"id {id_type}, text_hash long, fingerprint long").write.parquet(path)
    signed = spark.read.parquet(path)

    linked = link_fingerprints(signed, max_bits)
    firsts = signed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    placed = firsts.join(linked, firsts["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component", "component_id")
    return signed.join(named, "fingerprint").select(
        "id", "text_hash", "fingerprint", "component", "component_id"
    )


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns."""
    members = near_duplicates(documents, id_column, text_column, **limits)
    kept = members.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "text_hash")).alias("kept"))
    kept = kept.select(F.col("kept.id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash"))
    same = documents[id_column].eqNullSafe(kept["_kept_id"]) & (F.xxhash64(documents[text_column]) == kept["_kept_hash"])
    return documents.join(kept, same).dropDuplicates(["_kept_id", "_kept_hash"]).drop("_kept_id", "_kept_hash")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the folder."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
