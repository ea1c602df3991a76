"""Benchmark decontamination: find documents that hold the text of test items, in any order.

Texts are compared as lower-case words without ASCII punctuation. A document
and an item that share a seed of `seed_words` words are tiled greedily: the
longest runs of words that both hold are marked first and marked words are
never used again, so passages that were moved around are all found. Runs are
searched with running Karp-Rabin codes, from long to short. An item counts as
leaked where the tiles cover at least `min_coverage` of its words. Items
shorter than a seed are looked for as a whole.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.words import Words, slices, split_words, window_hashes
from sensorlens.sources.tables import read_table

SEED_WORDS = 5
MIN_COVERAGE = 0.6
#: Bytes of test items that a task holds at once; larger benchmarks are searched block by block.
BLOCK_BYTES = 1 << 24

#: ASCII punctuation becomes a space.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[list(string.punctuation.encode())] = 0x20


def plain_words(texts: pa.Array) -> Words:
    """The lower-case words of each text, without ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), PLAIN)


def greedy_tiles(text: np.ndarray, item: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in item, words) of at least `min_words` words, longest first."""
    tiles = []
    in_text, in_item = np.zeros(len(text), bool), np.zeros(len(item), bool)
    length = len(item)
    while length >= min_words:
        runs = []
        if len(text) >= length:
            codes = window_hashes(item, length)[: len(item) - length + 1]
            running = window_hashes(text, length)[: len(text) - length + 1]
            for at in np.flatnonzero(np.isin(running, codes)).tolist():
                for place in np.flatnonzero(codes == running[at]).tolist():
                    size = 0
                    while (
                        at + size < len(text)
                        and place + size < len(item)
                        and text[at + size] == item[place + size]
                        and not in_text[at + size]
                        and not in_item[place + size]
                    ):
                        size += 1
                    if size >= length:
                        runs.append((-size, at, place))
        for size, at, place in sorted(runs):
            if not in_text[at : at - size].any() and not in_item[place : place - size].any():
                in_text[at : at - size] = in_item[place : place - size] = True
                tiles.append((at, place, -size))
        length = length - 1 if length <= 2 * min_words else max(2 * min_words, length // 2)
    return tiles


class ItemIndex:
    """The words of a block of test items, and the items that each seed occurs in."""

    def __init__(self, texts: list[str], seed_words: int):
        words = plain_words(pa.array(texts, pa.string()))
        hashes = words.hashes()
        self.items = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.seed_words = seed_words
        self.seeds: dict[int, np.ndarray] = {}
        for size in sorted({min(len(i), seed_words) for i in self.items} - {0}):
            owner = words.text_of_word()
            fits = words.window_starts(size) & (np.minimum(words.counts, seed_words)[owner] == size)
            pairs = np.unique(np.rec.fromarrays([window_hashes(hashes, size)[fits], owner[fits]]))
            self.seeds[size] = pairs

    def shared(self, hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(place of a seed in the texts, item) for all seeds that texts and items share."""
        places, items = [], []
        for size, pairs in self.seeds.items():
            codes = window_hashes(hashes, size)
            at = np.flatnonzero(np.isin(codes, pairs["f0"], kind="sort") & words.window_starts(size))
            low = np.searchsorted(pairs["f0"], codes[at], "left")
            n = np.searchsorted(pairs["f0"], codes[at], "right") - low
            places.append(np.repeat(at, n))
            items.append(pairs["f1"][np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return (np.concatenate(places), np.concatenate(items)) if places else (np.zeros(0, int), np.zeros(0, int))


def _near_seeds(begin: int, end: int, seeds: np.ndarray, reach: int) -> np.ndarray:
    """Places from begin to end within `reach` words of a seed; only these can be in a tile."""
    near = np.zeros(end - begin + 1, np.int64)
    np.add.at(near, np.maximum(seeds - reach, begin) - begin, 1)
    np.add.at(near, np.minimum(seeds + reach, end) - begin, -1)
    return begin + np.flatnonzero(np.cumsum(near[:-1]) > 0)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    seed_words: int = SEED_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row per leaked item and document: id, text_hash, item_id, item_words, covered_words, n_tiles, coverage.

    Null and empty texts and items match nothing; repeated rows are reported for each row.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.col(text_column).cast("string").alias("text"),
    )
    types = {c: f.schema[c].dataType.simpleString() for f, c in ((rows, "id"), (items, "item_id"))}
    schema = (
        f"id {types['id']}, text_hash long, item_id {types['item_id']}, "
        "item_words long, covered_words long, n_tiles long, coverage double"
    )

    def search(block: list) -> DataFrame:
        names, texts = [r["item_id"] for r in block], [r["text"] for r in block]

        def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(texts, seed_words)
            for batch in batches:
                for part in slices(batch, "text"):
                    words = plain_words(part.column("text"))
                    hashes = words.hashes()
                    places, items = index.shared(hashes, words)
                    owner = np.searchsorted(words.first, places, "right") - 1
                    order = np.lexsort((places, items, owner))
                    places, items, owner = places[order], items[order], owner[order]
                    new = np.flatnonzero(np.append(True, (np.diff(items) != 0) | (np.diff(owner) != 0))[: len(items)])
                    found = []
                    for a, b in zip(new, np.append(new, len(items))[1:], strict=True):
                        text, item = owner[a], index.items[items[a]]
                        near = _near_seeds(words.first[text], words.first[text + 1], places[a:b], len(item))
                        tiles = greedy_tiles(hashes[near], item, min(seed_words, len(item)))
                        covered = sum(n for _, _, n in tiles)
                        if covered >= min_coverage * len(item):
                            found.append((text, items[a], len(item), covered, len(tiles), covered / len(item)))
                    if found:
                        text, item, *counts = zip(*found, strict=True)
                        columns = [part.column("id").take(pa.array(text)), part.column("text_hash").take(pa.array(text))]
                        columns += [pa.array([names[i] for i in item]), *map(pa.array, counts)]
                        yield pa.RecordBatch.from_arrays(
                            columns, ["id", "text_hash", "item_id", "item_words", "covered_words", "n_tiles", "coverage"]
                        )

        return rows.mapInArrow(tile, schema)

    place = F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    return reduce(DataFrame.union, (search(items.where(place == b).collect()) for b in range(n_blocks)))


def drop_leaked_documents(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits
) -> DataFrame:
    """The documents that hold no leaked item, with all their columns."""
    leaks = find_leaks(documents, benchmark, id_column, text_column, **limits)
    leaked = leaks.select(F.col("id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_hash")).distinct()
    same = documents[id_column].eqNullSafe(leaked["_dropped_id"]) & (F.xxhash64(documents[text_column]) == leaked["_dropped_hash"])
    return documents.join(leaked, same, "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the folder that hold items of its benchmark, one row per document and item."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return leaks.drop("text_hash").withColumnRenamed("id", "doc_id")
