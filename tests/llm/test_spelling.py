"""Spelling variants against comparing every pair of words."""

import random
import re
from collections import Counter

from sensorlens.llm import spelling
from tests.llm.texts import made_up_documents, made_up_rows, no_documents

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :]


def plain_groups(words, min_chars, min_count, min_ratio):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_chars and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= min_ratio * counts[w]}
    out = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        out.add((word, n, len(near[word]), forms.get(word), counts.get(forms.get(word)), root))
    return out


def test_runs_of_letters(spark):
    expected = Counter(
        (r[0], w.translate(LOWER)) for r in made_up_rows() for w in re.findall("[A-Za-zÀ-ÿ]+", r[1] or "")
    )
    assert Counter(tuple(r) for r in spelling.letter_runs(made_up_documents(spark)).collect()) == expected


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_ENTRIES", 300)
    rng = random.Random(2)
    words = [None] * 9
    for length in (2, 3, 4, 5, 6, 9):  # few letters, so that words have many neighbours
        for _ in range(120):
            words += ["".join(rng.choices("abé", k=length))] * rng.choice((1, 2, 9, 60))
    for word in ("government", "because"):  # made-up misspellings, some of them misspelt again
        for n in (3000, 300, 30, 3):
            words += [word] * n
            at = rng.randrange(len(word))
            word = word[:at] + word[at + 1 :]
    table = spark.createDataFrame([(w,) for w in words], "word string")
    for min_chars, min_count, min_ratio in ((2, 1, 5), (5, 2, 1.5)):
        found = spelling.group_variants(table, min_chars, min_count, min_ratio).select("word", "n", "n_near", "form", "form_n", "root")
        rows = [tuple(r) for r in found.collect()]
        assert len(rows) == len(set(rows))
        assert set(rows) == plain_groups(words, min_chars, min_count, min_ratio)


def test_empty_tables(spark):
    assert spelling.group_variants(spelling.letter_runs(no_documents(spark))).count() == 0
