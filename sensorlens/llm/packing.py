"""Token-id output: documents packed into rows of equal length for training.

Documents are encoded, ended by a separator token and cut into pieces of at most
`row_tokens` tokens; no token is dropped. Pieces are packed best-fit-decreasing:
the longest first, each into the row with the least room that still takes it. A
segment tree over the amounts of room finds that row in a few steps. Each task
packs what it reads, in lots of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.words import slices
from sensorlens.sources.tables import read_table

ROW_TOKENS = 2048
#: Tokens packed together; rows left partly empty are at most one for each lot, in practice.
LOT_TOKENS = 1 << 22

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """Open rows by the room left in them; finds the smallest sufficient room in logarithmic time."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least `needed`."""
        node = needed + self.size
        while not self.count[node]:
            while node & 1:  # no more room to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return room, self.rows[room].pop()


def pack_best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Places of the sizes that go into each row, largest sizes first."""
    rows: list[list[int]] = []
    tree = RoomTree(capacity)
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        room, row = tree.take(size) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(at)
        tree.add(room - size, row)
    return rows


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of a byte-level BPE vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def pack_documents(
    documents: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    row_tokens: int = ROW_TOKENS,
) -> DataFrame:
    """Packed rows: input_ids, cu_seqlens, position_ids, doc_ids, doc_starts and n_tokens.

    input_ids and position_ids are binary: `row_tokens` little-endian 32-bit integers each, so that
    the rows of a file form a matrix (`np.frombuffer(value, "<i4")` reads one). Unused ones at the end hold the
    separator, len(ranks), and position zero, and lie behind the last entry of cu_seqlens.
    Segment i is input_ids[cu_seqlens[i]:cu_seqlens[i + 1]]: tokens of doc_ids[i] from
    doc_starts[i] on. Positions begin at zero in each segment. Null and empty texts give
    the separator alone. Repeated rows stay.
    """
    separator = len(ranks)

    def pack(parts: list[tuple[object, int, np.ndarray]], id_type: pa.DataType) -> pa.RecordBatch:
        rows = pack_best_fit(np.array([len(ids) for _, _, ids in parts]), row_tokens)
        matrix = np.full((len(rows), row_tokens), separator, "<i4")
        positions = np.zeros((len(rows), row_tokens), "<i4")
        count_up = np.arange(row_tokens, dtype=np.int32)
        columns: dict[str, list] = {c: [] for c in ("ends", "docs", "starts", "n")}
        for at, row in enumerate(rows):
            ends = [0]
            for i in row:
                ids = parts[i][2]
                begin, end = ends[-1], ends[-1] + len(ids)
                matrix[at, begin:end], positions[at, begin:end] = ids, count_up[: len(ids)]
                ends.append(end)
            columns["ends"].append(ends)
            columns["docs"].append([parts[i][0] for i in row])
            columns["starts"].append([parts[i][1] for i in row])
            columns["n"].append(ends[-1])
        return pa.RecordBatch.from_pydict(
            {
                "input_ids": pa.array([r.tobytes() for r in matrix], pa.binary()),
                "cu_seqlens": pa.array(columns["ends"], pa.list_(pa.int32())),
                "position_ids": pa.array([r.tobytes() for r in positions], pa.binary()),
                "doc_ids": pa.array(columns["docs"], pa.list_(id_type)),
                "doc_starts": pa.array(columns["starts"], pa.list_(pa.int64())),
                "n_tokens": pa.array(columns["n"], pa.int64()),
            }
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        parts, held, id_type = [], 0, None
        for batch in batches:
            id_type = batch.schema.field("id").type
            for part in slices(batch, "text"):
                for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), separator).astype(np.int32)
                    parts += [(doc, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                    held += len(ids)
                if held >= LOT_TOKENS:
                    yield pack(parts, id_type)
                    parts, held = [], 0
        if parts:
            yield pack(parts, id_type)

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        encode,
        "input_ids binary, cu_seqlens array<int>, position_ids binary, "
        f"doc_ids array<{id_type}>, doc_starts array<long>, n_tokens long",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the folder as packed rows of ROW_TOKENS token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_ranks("byte_bpe_50k.tiktoken"))
