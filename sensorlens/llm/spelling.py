"""Spelling variants: group rare words with the frequent word that is one edit away.

Two words are near if one inserted, deleted or replaced letter makes them equal. A word's
form is its most frequent near word, if that is several times as frequent as the word itself.

One edit leaves either the first or the second half of the shorter word as it is. So each
word enters lists of words of about its length that share its first half and, spelled
backwards, lists that share its second half. Each list is sorted and scanned once for every
word in it. The scan keeps the rows of a banded edit matrix: neighbours in the list share a
prefix, so the rows of that prefix are used again, and as soon as all values of a row exceed
one edit, all words that share the prefix are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import new_run_dir

#: Letters A to Z and the letters of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_CHARS = 6
MIN_COUNT = 5
MIN_RATIO = 5
#: List entries handled by one task at a time, about.
PART_ENTRIES = 1 << 15


def letter_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word) for each run of letters in the texts, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.col(text_column).cast("string"), F.lit(LETTERS), F.lit(0))
    found = documents.select(F.col(id_column).alias("id"), F.explode(runs).alias("run"))
    ascii_only = F.octet_length("run") == F.length("run")
    lowered = F.when(ascii_only, F.lower("run")).otherwise(F.translate("run", CAPITALS, CAPITALS.lower()))
    return found.select("id", lowered.alias("word"))


class SortedWords:
    """Words in order, which share their first `shared` letters, with the prefix lengths that neighbours share."""

    def __init__(self, words: list[str], shared: int):
        self.words, self.shared = words, shared
        self.common = [shared] + [len(commonprefix(pair)) for pair in zip(words, words[1:], strict=False)]
        # the next word that shares less with its neighbour than this one does
        self.jumps, open_places = [len(words)] * len(words), []
        for at, common in enumerate(self.common):
            while open_places and self.common[open_places[-1]] > common:
                self.jumps[open_places.pop()] = at
            open_places.append(at)

    def one_edit_from(self, word: str) -> Iterator[int]:
        """Places of the words that are exactly one edit away from `word`, which shares the prefix too."""
        padded = word + "\0\0"
        # row d: edits between the first d letters of a listed word and the first d - 1, d and d + 1 of `word`
        rows = [(1, 0, 1)] * (max(map(len, self.words)) + 1)
        at, depth, end = 0, self.shared, len(self.words)
        while at < end:
            listed = self.words[at]
            depth = min(depth, self.common[at])
            less, same, more = rows[depth]
            while depth < len(listed):
                letter = listed[depth]
                less = min(same + 1, less + (letter != padded[depth - 1]))
                same = min(more + 1, less + 1, same + (letter != padded[depth]))
                more = min(same + 1, more + (letter != padded[depth + 1]))
                depth += 1
                rows[depth] = less, same, more
                if less > 1 and same > 1 and more > 1:
                    break
            else:
                longer = len(word) - len(listed)
                if -1 <= longer <= 1 and (less, same, more)[longer + 1] == 1:
                    yield at
                at += 1
                continue
            at += 1
            while at < end and self.common[at] >= depth:
                at = self.jumps[at]


def _near_words(part: pa.Table) -> pa.Table:
    """For each word of the lists of a part: its near words in the list, and the most frequent of them."""
    part = part.sort_by([("backward", "ascending"), ("size", "ascending"), ("half", "ascending"), ("word", "ascending")])
    lists = list(zip(*(part.column(c).to_pylist() for c in ("backward", "size", "half")), strict=True))
    words, counts = part.column("word").to_pylist(), part.column("n").to_pylist()
    out: dict[str, list] = {"word": [], "n_near": [], "form_n": [], "form": []}
    at = 0
    while at < len(words):
        stop = at + 1
        while stop < len(words) and lists[stop] == lists[at]:
            stop += 1
        if stop - at > 1:
            backward, size, half = lists[at]
            listed = SortedWords(words[at:stop], len(half))
            for word in listed.words:
                best, n_near = None, 0
                for i in listed.one_edit_from(word):
                    near = listed.words[i]
                    # found in another list: two longer words, or words that share their first half as well
                    if len(word) == len(near) > size or (backward and word[-(size // 2) :] == near[-(size // 2) :]):
                        continue
                    n_near += 1
                    best = min(best or (0, ""), (-counts[at + i], near[::-1] if backward else near))
                if best:
                    row = (word[::-1] if backward else word, n_near, -best[0], best[1])
                    for column, value in zip(out.values(), row, strict=True):
                        column.append(value)
        at = stop
    return pa.table(out, pa.schema({"word": pa.string(), "n_near": pa.int64(), "form_n": pa.int64(), "form": pa.string()}))


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "spelling")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): forms followed to the last. Each turn doubles the steps taken."""
    roots = _written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = _written(
            roots.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            )
        )
    return roots.select("word", "root")


def group_variants(
    words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO
) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each distinct word, given one row (word) per occurrence.

    Words count from `min_chars` letters (2 at least) and `min_count` occurrences on; null words do not.
    form is the near word with the most occurrences (form_n), the first in code-point order of several,
    and null if it has fewer than `min_ratio` times the word's own. root is where the forms lead, the word
    itself if it has none.
    """
    if min_chars < 2:
        raise ValueError("min_chars must be 2 or more")
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    counts = _written(counts.where(F.col("n") >= min_count))
    n_parts = 4 * counts.count() // PART_ENTRIES + 1

    lists = []
    for backward, letters in ((False, F.col("word")), (True, F.reverse("word"))):
        for shorter in (0, 1):  # the word is one of the shorter words of its list, or one letter longer
            size = F.length("word") - shorter
            half = F.floor(size / 2) if not backward else F.ceil(size / 2)
            names = {"backward": F.lit(backward), "size": size, "half": F.left(letters, half.cast("int")), "word": letters}
            lists.append(F.struct(*[value.alias(name) for name, value in names.items()]))
    entries = counts.select("n", F.inline(F.array(*lists))).where(F.col("size") >= min_chars)
    part = F.pmod(F.xxhash64("backward", "size", "half"), F.lit(n_parts))
    scanned = (
        # dealt out by number, as the lists are small but take long to scan
        entries.withColumn("part", part)
        .repartition(n_parts, "part")
        .groupBy("part")
        .applyInArrow(_near_words, "word string, n_near long, form_n long, form string")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    )
    likely = -F.col("best.rank") >= min_ratio * F.col("n")
    grouped = _written(
        counts.join(scanned, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(likely, F.col("best.form")).alias("form"),
            F.when(likely, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = _roots(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
