"""Token counts of documents from a two-tier table of pre-token lengths.

A byte-level BPE tokenizer splits a text into pre-tokens and encodes each by
itself, so a text's count is the sum over its words, each taken with a space
before it. The lengths of the words that are frequent in the whole corpus go to
every task in a table of fixed size; other words are encoded where they are met
and remembered there. No words are shuffled: finding the frequent ones moves
only a few candidates of each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlens.llm.bpe import read_definition
from sensorlens.llm.words import Words, mix, slices, span_hashes, split_words
from sensorlens.sources.tables import read_table

TOKEN_LIMIT = 1024
#: Entries of the table that all tasks hold, and candidates that a task names for each piece of text.
FREQUENT_WORDS = 1 << 16
CANDIDATES = 1 << 12
#: Other words whose lengths a task remembers; the memory is emptied when full.
REMEMBERED_WORDS = 1 << 20

#: Characters encoded in one call, where each text counts as so many more.
ENCODED_CHARS = 1 << 17
WORD_OVERHEAD = 32

#: White space beyond ASCII also splits pre-tokens; texts that hold some are encoded whole.
OTHER_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _units(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(start, code) of each word together with a space right before it."""
    first = np.isin(words.starts, words.offsets[:-1])
    spaced = ~first & (words.data[words.starts - 1] == 0x20)
    codes = span_hashes(words.data, words.starts, words.ends)
    return words.starts - spaced, np.where(spaced, codes, mix(codes))


def _lengths(tokenizer: Tokenizer, texts: list[str]) -> np.ndarray:
    """Token counts of the texts, which are encoded in parts: the library keeps a large object for each until a call ends."""
    out, part, size = [], [], 0
    for text in texts:
        part.append(text)
        size += len(text) + WORD_OVERHEAD
        if size >= ENCODED_CHARS:
            out += [len(e.ids) for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            part, size = [], 0
    out += [len(e.ids) for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
    return np.array(out, np.int64)


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def frequent_lengths(texts: DataFrame, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes, in order, and token counts of the corpus's most frequent words; FREQUENT_WORDS at most."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"))
                starts, codes = _units(words)
                code, first, count = np.unique(codes, return_index=True, return_counts=True)
                top = np.argsort(-count, kind="stable")[:CANDIDATES]
                spans = zip(starts[first[top]], words.ends[first[top]], strict=True)
                unit = [words.data[a:b].tobytes().decode() for a, b in spans]
                yield pa.RecordBatch.from_pydict(
                    {"code": code[top].view(np.int64), "unit": pa.array(unit, pa.string()), "n": count[top]}
                )

    found = texts.mapInArrow(name, "code long, unit string, n long").where(F.length("unit") <= 64)
    totals = found.groupBy("code", "unit").agg(F.sum("n").alias("n"))
    top = totals.orderBy(F.desc("n"), "code").limit(FREQUENT_WORDS).toPandas()
    codes = top["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], _lengths(load_tokenizer(definition), top["unit"].tolist())[order]


def count_tokens(
    documents: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens) for each row, given the text of a byte-level BPE tokenizer file.

    Null texts count as empty. Strings of special tokens inside a text count as the library
    takes them by default, as one token. Repeated rows stay.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    frequent, lengths = frequent_lengths(rows.select("text"), definition)
    special = [t.content for t in load_tokenizer(definition).get_added_tokens_decoder().values()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        remembered: dict[int, int] = {}

        def look_up(words: Words, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
            code, first, place = np.unique(codes, return_index=True, return_inverse=True)
            out = np.full(len(code), -1, np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, code), len(frequent) - 1)
                out = np.where(frequent[at] == code, lengths[at], -1)
            rare = np.flatnonzero(out < 0)
            keys = code[rare].tolist()
            new = [i for i, k in enumerate(keys) if k not in remembered]
            if len(remembered) + len(new) > REMEMBERED_WORDS:
                remembered.clear()
                new = list(range(len(keys)))
            spans = zip(starts[first[rare[new]]], words.ends[first[rare[new]]], strict=True) if new else ()
            texts = [words.data[a:b].tobytes().decode() for a, b in spans]
            remembered.update(zip([keys[i] for i in new], _lengths(tokenizer, texts).tolist(), strict=True))
            out[rare] = [remembered[k] for k in keys]
            return out[place]

        def gaps(words: Words, starts: np.ndarray) -> np.ndarray:
            """Tokens of each text's white space, without the single spaces that go with words."""
            ends = np.insert(words.ends, words.first[:-1], words.offsets[:-1])
            nexts = np.insert(starts, words.first[1:], words.offsets[1:] - 1)
            owner = np.repeat(np.arange(len(words.counts)), words.counts + 1)
            last = np.cumsum(words.counts + 1) - 1
            tokens = np.minimum(nexts - ends, 1)
            runs = np.flatnonzero(nexts - ends > 1)
            trailing = np.isin(runs, last)
            texts = []
            for at, is_last in zip(runs.tolist(), trailing.tolist(), strict=True):
                space = words.data[ends[at] : nexts[at]].tobytes().decode()
                own_last = not is_last and words.data[nexts[at]] != 0x20
                texts.append(space[:-1] if own_last else space)
                tokens[at] = own_last
            different = {t: i for i, t in enumerate(dict.fromkeys(texts))}
            counts = _lengths(tokenizer, list(different))
            tokens[runs] += np.array([counts[different[t]] for t in texts], np.int64)
            return np.bincount(owner, weights=tokens, minlength=len(words.counts)).astype(np.int64)

        for batch in batches:
            for part in slices(batch, "text"):
                texts = pc.fill_null(part.column("text"), "")
                words = split_words(texts)
                starts, codes = _units(words)
                sums = np.append(0, np.cumsum(look_up(words, starts, codes)))[words.first]
                tokens = np.diff(sums) + gaps(words, starts)
                whole = pc.match_substring_regex(texts, f"[{''.join(map(chr, OTHER_SPACES))}]")
                for string in special:
                    whole = pc.or_(whole, pc.match_substring(texts, string))
                at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
                tokens[at] = _lengths(tokenizer, texts.take(pa.array(at)).to_pylist())
                yield pa.RecordBatch.from_pydict(
                    {"id": part.column("id"), "n_bytes": np.diff(words.offsets) - 1, "n_tokens": tokens}
                )

    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document of the folder, and whether it is over TOKEN_LIMIT tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), read_definition("byte_bpe_50k.json"))
    return counts.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
