"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts the next word from up to three words before it. A context
becomes a state only if it passes a divergence test: leaving out one occurrence
at a time, its own next-word counts must predict the training text better than
those of the next shorter context. A state's distribution is smoothed with that
of its longest shorter state (Witten-Bell), down to the root, which holds the
word frequencies. A text is scored with the longest state at each word.

Every word can be a context and a next word. The most frequent words have numbers
by rank, all others 31 bits of their hash, so two rare words may share a number once
there are many millions. Rare words count one by one; only in the divergence tests
do they share their frequency equally, and after one of the most common words alone
they share what that word says about rare words as a whole.

The work is spread by context. Texts are dealt out in packs. A pack enters each run
of four words once, with its count in the training texts; the part of the tree that
holds the run's contexts grows from the runs of all packs and answers with two
numbers for each: P(word | state) = own + shared * P(word). The contexts of one
common word would gather too much in one part. Their next words are summed up first,
and the resulting table, whose size is fixed, goes to all parts. No other part of the
tree is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm.words import LOWER, mix, slices, split_words
from sensorlens.session import new_run_dir
from sensorlens.sources.tables import read_table

#: Words numbered by rank, and those of them whose one-word contexts are summed up first.
FREQUENT = (1 << 16) - 2
COMMON = 64
#: Word runs in one part of the tree and distinct words counted together, about.
PART_RUNS = 1 << 20
#: Runs of a part whose states grow together, about: growing takes some 200 bytes for each.
GROWN_RUNS = 1 << 16
FOLDS, HELD_OUT_FOLD = 5, 1
RARE = np.uint64(1 << 31)
LOW = np.uint64((1 << 32) - 1)
HALF = np.uint64(32)


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one type and length, compressed: the first bytes of all rows, then all second bytes and so on."""
    rows = np.stack(columns, axis=1)
    data = rows.view(np.uint8).reshape(len(rows), rows.dtype.itemsize * len(columns)).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def rounded(values: np.ndarray) -> np.ndarray:
    """As 32-bit floats with 16 bits of precision: the last byte is zero and takes no space when compressed."""
    return ((values.astype(np.float32).view(np.uint32) + np.uint32(0x80)) & np.uint32(0xFFFFFF00)).view(np.float32)


def unpacked(data: bytes, kind: type, columns: int = 1) -> np.ndarray:
    """What `packed` was given, as one array for each column."""
    size = np.dtype(kind).itemsize * columns
    plain = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), np.uint8)
    rows = np.ascontiguousarray(plain.reshape(size, -1).T).view(kind).reshape(-1, columns)
    return np.ascontiguousarray(rows.T)


def packed_rows(first: np.ndarray, *others: np.ndarray) -> bytes:
    """64-bit rows in ascending order. The first column is kept as steps, which are small."""
    return packed(np.diff(first, prepend=np.uint64(0)), *others)


def unpacked_rows(data: bytes, columns: int = 1) -> np.ndarray:
    rows = unpacked(data, np.uint64, columns)
    np.cumsum(rows[0], out=rows[0])
    return rows


def grouped_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, sum of counts of each, place of each entry's key)."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct)), place


def changes(columns: list[np.ndarray]) -> np.ndarray:
    """Whether each row differs from the one before it; the first does."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return out


def grouped_rows(columns: list[np.ndarray], weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """(distinct rows in ascending order, sum of weights of each, place of each entry's row)."""
    order = np.argsort(columns[-1])
    for column in columns[-2::-1]:
        order = order[np.argsort(column[order], kind="stable")]
    ordered = [c[order] for c in columns]
    new = changes(ordered)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    rows = [c[new] for c in ordered]
    return rows, np.bincount(place, weights=weights, minlength=len(rows[0])), place


@dataclass
class Frequencies:
    """Word frequencies of the training texts.

    codes, counts: the most frequent words; chances: probability of each of them, then of an
    end and of all other words together; mass: what a count is divided by.
    """

    n_tokens: int
    n_texts: int
    codes: np.ndarray
    chances: np.ndarray
    n_rare: int
    mass: float
    common: int

    @property
    def end(self) -> int:
        return len(self.chances) - 2

    def kinds(self, words: np.ndarray) -> np.ndarray:
        """Place in `chances` of each word number."""
        return np.minimum(words, np.uint64(self.end + 1)).astype(np.int64)

    def is_common(self, words: np.ndarray) -> np.ndarray:
        return (words < self.common) | (words == self.end)

    def equal_chances(self) -> np.ndarray:
        """Probability of one word of each kind, if rare words share theirs equally."""
        return np.append(self.chances[:-1], self.chances[-1] / max(self.n_rare, 1))


def divergence(counts: np.ndarray, totals: np.ndarray, kinds: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """What each next word adds to the evidence for its context: log-likelihood gained, one occurrence left out."""
    with np.errstate(divide="ignore", invalid="ignore"):
        left_out = (counts - 1 + kinds * prior) / (totals - 1 + kinds)
        return np.where(counts > 0, counts * np.log(left_out / prior), 0.0)


def state_chances(
    near: np.ndarray, far: np.ndarray, counts: np.ndarray, words: Frequencies, after_common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(own, shared) of each run: P(word | longest state) = own + shared * P(word). Runs are distinct and ascend.

    near holds the last word before the predicted one in its upper half and the one before that in
    its lower half; far the third word and the predicted one. counts: occurrences in training texts,
    which may be zero. after_common: P(kind | word) / P(kind) for each common word and the end.

    Runs without a common context do not depend on each other, so only some contexts grow at a time.
    """
    last = near >> HALF
    begins = np.flatnonzero(changes([np.where(words.is_common(last), near, last)]))
    del last
    bounds = [*begins[np.flatnonzero(np.diff(begins // GROWN_RUNS, prepend=-1))], len(near)]
    own, shared = np.empty(len(near), np.float32), np.empty(len(near), np.float32)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own[a:b], shared[a:b] = context_chances(near[a:b], far[a:b], counts[a:b], words, after_common)
    return own, shared


def context_chances(
    near: np.ndarray, far: np.ndarray, counts: np.ndarray, words: Frequencies, after_common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """`state_chances` of the runs of some contexts, which are all there."""
    symbols, last = far & LOW, near >> HALF
    kind = words.kinds(symbols)
    chance = words.equal_chances()[kind]
    common = words.is_common(last)
    own = np.zeros(len(near))
    shared = np.where(common, after_common[np.minimum(last, np.uint64(words.common)).astype(np.int64), kind], 1.0)
    every = np.arange(len(near))
    for depth, columns in enumerate(([last], [near], [near, far >> HALF])):
        context = np.cumsum(changes(columns)) - 1
        totals = np.bincount(context, weights=counts)
        if depth == 2:
            first, arc = every, every
        else:
            codes = mix(mix(columns[0]) + symbols)
            order = np.argsort(codes)
            new = changes([codes[order]])
            first, arc = order[new], np.empty(len(order), np.int64)
            arc[order] = np.cumsum(new) - 1
        c, owner = np.bincount(arc, weights=counts, minlength=len(first)), context[first]
        kinds = np.bincount(owner, weights=c > 0, minlength=len(totals))
        # shorter contexts decide own and shared so far, so they are the same for all runs of an arc
        prior = own[first] + shared[first] * chance[first]
        evidence = divergence(c, totals[owner], kinds[owner], prior)
        state = (totals > 1) & (np.bincount(owner, weights=evidence, minlength=len(totals)) > 0)
        grown = state[context] & ~common if depth == 0 else state[context]
        n, k = totals[context], kinds[context]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(grown, (c[arc] + k * own) / (n + k), own)
            shared = np.where(grown, k * shared / (n + k), shared)
    numbered = symbols < RARE  # their P(word) is known here, so one number is enough
    return np.where(numbered, own + shared * chance, own), np.where(numbered, 0.0, shared)


def count_words(rows: DataFrame, frequent: int, common: int, part_runs: int) -> Frequencies:
    """Word frequencies of the training texts, ends included. The driver receives the frequent words only."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // (4 * part_runs) + 1

    def together(packs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        codes, sums, _ = grouped_sums(*map(np.concatenate, zip(*packs, strict=True)))
        counts, part = sums.astype(np.int64), mix(codes) % np.uint64(n_parts)
        for i in np.unique(part):
            at = part == i
            yield pa.RecordBatch.from_pydict(
                {"part": [int(i)], "codes": [packed_rows(codes[at])], "counts": [packed(counts[at])]}
            )

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct words and their counts, of as many packs together as have some `part_runs` words."""
        packs, size = [], 0
        for batch in batches:
            for pack in slices(batch, "text"):
                packs.append(np.unique(split_words(pack.column("text"), LOWER).hashes(), return_counts=True))
                size += len(packs[-1][0])
                if size >= part_runs:
                    yield from together(packs)
                    packs, size = [], 0
        if packs:
            yield from together(packs)

    def add_up(part: pa.Table) -> pa.Table:
        codes = np.concatenate([unpacked_rows(x.as_py())[0] for x in part.column("codes")])
        counts = np.concatenate([unpacked(x.as_py(), np.int64)[0] for x in part.column("counts")])
        codes, sums, _ = grouped_sums(codes, counts)
        top = np.argsort(-sums, kind="stable")[:frequent]
        total = {"code": [None], "n": [int(sums.sum())], "distinct": [len(codes)]}
        schema = pa.schema({"code": pa.int64(), "n": pa.int64(), "distinct": pa.int64()})
        words = {"code": codes[top].view(np.int64), "n": sums[top].astype(np.int64), "distinct": np.zeros(len(top), np.int64)}
        return pa.concat_tables([pa.table(total, schema), pa.table(words, schema)])

    training = rows.where(~F.col("held_out"))
    entered = training.mapInArrow(enter, "part long, codes binary, counts binary")
    path = new_run_dir(rows.sparkSession, "word_counts")
    entered.groupBy("part").applyInArrow(add_up, "code long, n long, distinct long").write.parquet(path)
    counted = rows.sparkSession.read.parquet(path)
    totals = counted.where("code is null").agg(F.sum("n"), F.sum("distinct")).first()
    words = counted.where("code is not null").orderBy(F.desc("n"), "code").limit(frequent).toPandas()
    n_texts = training.count()
    n_tokens, n_distinct = (totals[0] or 0) + n_texts, (totals[1] or 0) + (n_texts > 0)
    mass = n_tokens + 0.5 * (n_distinct + 1)
    chances = np.zeros(frequent + 2)
    chances[: len(words)] = (words["n"].to_numpy(np.int64) + 0.5) / mass
    chances[frequent] = (n_texts + 0.5) / mass
    chances[frequent + 1] = max(1 - chances.sum(), 0.5 / mass)
    codes = words["code"].to_numpy(np.int64).view(np.uint64)
    return Frequencies(n_tokens, n_texts, codes, chances, n_distinct - len(words), mass, common)


def read_pack(row: dict, words: Frequencies) -> tuple[np.ndarray, ...]:
    """(tokens of each text, learned from, rare, near, far) of a pack's runs; each text has a run for its end too."""
    counts = np.array(row["counts"], np.int64) + 1
    ends = np.cumsum(counts)
    symbols = np.full(ends[-1] + 3, words.end, np.uint64)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    symbols[3:][inside] = unpacked(row["symbols"], np.uint32)[0]
    symbols[symbols == RARE] = (np.frombuffer(row["others"], np.uint64) >> np.uint64(33)) | RARE
    place = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
    last, second, third = (
        np.where(place >= back, symbols[3 - back : len(symbols) - back], np.uint64(words.end)) for back in (1, 2, 3)
    )
    learned = np.repeat(~np.array(row["held_out"], bool), counts)
    return counts, learned, symbols[3:] >= RARE, (last << HALF) | second, (third << HALF) | symbols[3:]


def chances_after_common(dealt: DataFrame, words: Frequencies) -> np.ndarray:
    """P(kind | word) / P(kind) of the next word, for each common word and the end; 1 where the word is no state."""
    size = len(words.chances)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, learned, _, near, far = read_pack(row, words)
                last = near >> HALF
                at = learned & words.is_common(last)
                context = np.minimum(last[at], np.uint64(words.common)).astype(np.int64)
                pairs, counts = np.unique(context * size + words.kinds(far[at] & LOW), return_counts=True)
                yield pa.RecordBatch.from_pydict({"context": pairs // size, "kind": pairs % size, "n": counts})

    def compare(context: pa.Table) -> pa.Table:
        counts = np.zeros(size)
        counts[context.column("kind").to_numpy()] = context.column("n").to_numpy()
        total, kinds = counts.sum(), np.count_nonzero(counts)
        seen = counts > 0
        state = total > 1 and divergence(counts[seen], total, kinds, words.chances[seen]).sum() > 0
        ratios = np.ones(size)
        if state:
            np.divide(counts + kinds * words.chances, (total + kinds) * words.chances, out=ratios, where=words.chances > 0)
        return pa.table({"context": context.column("context")[:1], "ratios": [ratios.astype(np.float32).tobytes()]})

    pairs = dealt.select("counts", "held_out", "symbols", "others").mapInArrow(count, "context long, kind long, n long")
    summed = pairs.groupBy("context", "kind").agg(F.sum("n").alias("n"))
    out = np.ones((words.common + 1, size), np.float32)
    for row in summed.groupBy("context").applyInArrow(compare, "context long, ratios binary").collect():
        out[row["context"]] = np.frombuffer(row["ratios"], np.float32)
    return out


def score_texts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent: int = FREQUENT,
    common: int = COMMON,
    part_runs: int = PART_RUNS,
) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row.

    Texts are lower-cased (A-Z) and end in an end mark, which counts as a token. The model learns
    from the rows outside the held-out fold of their ids; null ids are learned from. Null texts
    count as empty; repeated rows stay. Scores are log10 probabilities.
    """
    fold = F.crc32(F.col(id_column).cast("string")) % FOLDS
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(fold == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    words = count_words(rows, frequent, common, part_runs)
    in_order = np.argsort(words.codes)
    sorted_codes = words.codes[in_order]
    n_parts = words.n_tokens // part_runs + 1
    part_type = np.min_scalar_type(n_parts)  # short integers are sorted much faster
    id_type = rows.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each pack of texts in one row: numbers of the frequent words, and codes of the rare ones."""
        place = TaskContext.get().partitionId() << 32
        for batch in batches:
            for pack in slices(batch, "text"):
                found = split_words(pack.column("text"), LOWER)
                hashes = found.hashes()
                symbols = np.full(len(hashes), RARE)
                if len(sorted_codes):
                    at = np.minimum(np.searchsorted(sorted_codes, hashes), len(sorted_codes) - 1)
                    symbols = np.where(sorted_codes[at] == hashes, in_order[at].astype(np.uint64), symbols)
                ids = pa.ListArray.from_arrays(pa.array([0, pack.num_rows], pa.int32()), pack.column("id"))
                yield pa.RecordBatch.from_pydict(
                    {
                        "pack": [place],
                        "ids": ids,
                        "held_out": [pack.column("held_out").to_pylist()],
                        "counts": [found.counts.tolist()],
                        "symbols": [packed(symbols.astype(np.uint32))],
                        "others": [hashes[symbols >= RARE].tobytes()],
                    }
                )
                place += 1

    packs = rows.mapInArrow(
        deal,
        f"pack long, ids array<{id_type}>, held_out array<boolean>, counts array<long>, symbols binary, others binary",
    )
    after_common = chances_after_common(packs, words)

    def distinct(columns: tuple[np.ndarray, ...], weights: np.ndarray, key: np.ndarray):
        """(distinct entries, sum of weights, place of each entry, bounds of each part), in a fixed order by part."""
        (part, *rows), sums, place = grouped_rows([(mix(key) % np.uint64(n_parts)).astype(part_type), *columns], weights)
        return rows, sums.astype(np.int32), place, np.searchsorted(part, np.arange(n_parts + 1))

    def entries(pack: pa.Table):
        """Distinct runs and rare words with their training counts."""
        row = pack.drop_columns(["ids"]).to_pylist()[0]
        counts, learned, rare, near, far = read_pack(row, words)
        last = near >> HALF
        runs = distinct((near, far), learned, np.where(words.is_common(last), near, last))
        others = np.frombuffer(row["others"], np.uint64)
        return row, counts, rare, far & LOW, (runs, distinct((others,), learned[rare], others))

    def enter(pack: pa.Table) -> pa.Table:
        row, *_, kinds = entries(pack)
        out: dict[str, list] = {c: [] for c in ("part", "words", "pack", "values", "counts")}
        for only_words, (columns, sums, _, bounds) in enumerate(kinds):
            for i in np.flatnonzero(np.diff(bounds)).tolist():
                a, b = bounds[i], bounds[i + 1]
                line = (i, only_words, row["pack"], packed_rows(*(c[a:b] for c in columns)), packed(sums[a:b]))
                for column, value in zip(out.values(), line, strict=True):
                    column.append(value)
        return pa.table(out, pa.schema(zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)))

    def grow(part: pa.Table) -> pa.Table:
        """Answers for each pack: own and shared chance of each of its runs, or the training count of each rare word."""
        counts = [unpacked(x.as_py(), np.int32)[0] for x in part.column("counts")]
        n_columns = 1 if part.column("words")[0].as_py() else 2
        columns = np.concatenate([unpacked_rows(x.as_py(), n_columns) for x in part.column("values")], axis=1)
        rows, sums, place = grouped_rows(list(columns), np.concatenate(counts))
        del columns
        answers = (sums,) if n_columns == 1 else state_chances(*rows, sums, words, after_common)
        answers = [rounded(a)[place] for a in answers]
        ends = np.cumsum([0, *map(len, counts)])
        replies = [packed(*(x[a:b] for x in answers)) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        return pa.table(
            {
                "pack": part.column("pack"),
                "part": part.column("part"),
                "words": part.column("words"),
                "answers": pa.array(replies, pa.binary()),
            }
        )

    def score(pack: pa.Table, replies: pa.Table) -> pa.Table:
        row, counts, rare, symbols, kinds = entries(pack)
        answers = [np.zeros((2 - i, len(sums))) for i, (_, sums, _, _) in enumerate(kinds)]
        for reply in replies.select(["part", "words", "answers"]).to_pylist():
            a, b = kinds[reply["words"]][3][reply["part"] :][:2]
            answers[reply["words"]][:, a:b] = unpacked(reply["answers"], np.float32, 2 - reply["words"])
        (own, shared), (known,) = (values[:, place] for values, (_, _, place, _) in zip(answers, kinds, strict=True))
        owner = np.repeat(np.arange(len(counts)), counts)
        chance = words.chances[words.kinds(symbols)]
        chance[rare] = (known + 0.5) / words.mass
        unseen = (symbols == words.end) & (words.n_texts == 0)
        unseen[rare] = known == 0
        return pa.table(
            {
                "id": pack.column("ids").combine_chunks().flatten(),
                "held_out": row["held_out"],
                "n_tokens": counts,
                "n_known": counts - np.bincount(owner[unseen], minlength=len(counts)),
                "train_tokens": np.full(len(counts), words.n_tokens),
                "base_score": np.bincount(owner, weights=np.log10(chance), minlength=len(counts)),
                "score": np.bincount(owner, weights=np.log10(own + shared * chance), minlength=len(counts)),
            }
        )

    dealt = packs.repartition("pack")
    entered = dealt.groupBy("pack").applyInArrow(enter, "part long, words int, pack long, values binary, counts binary")
    replies = entered.groupBy("part", "words").applyInArrow(grow, "pack long, part long, words int, answers binary")
    return (
        dealt.groupBy("pack")
        .cogroup(replies.groupBy("pack"))
        .applyInArrow(
            score,
            f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and base score of every document of the folder."""
    return score_texts(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
