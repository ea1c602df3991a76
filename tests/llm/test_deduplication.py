"""Near-duplicates, repeated passages, benchmark leaks and quality rules against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from sensorlens.llm import decontaminate, quality, repeats, simhash
from sensorlens.llm.components import connected_components
from tests.llm.texts import made_up_documents, made_up_rows, no_documents, words

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_fingerprint(text):
    found = words((text or "").translate(LOWER))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    texts = [r[1] for r in made_up_rows()]
    assert simhash.fingerprints(pa.array(texts, pa.string())).tolist() == [plain_fingerprint(t) for t in texts]


def test_gray_index_finds_all_near_codes():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64) << np.uint64(26))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    found = {(a, b) for who, at in simhash.GrayIndex(codes, ~codes).search(codes, 2) for a, b in zip(who, at)}
    near = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2)
    assert found == set(map(tuple, near))


def test_near_duplicate_components(spark):
    rows = simhash.near_duplicates(made_up_documents(spark)).collect()
    assert len(rows) == len(made_up_rows())
    codes = np.array([plain_fingerprint(r[1]) for r in made_up_rows()], np.uint64)
    ids = [r[0] for r in made_up_rows()]
    roots = np.arange(len(codes))
    for i, code in enumerate(codes):
        near = np.flatnonzero(np.bitwise_count(codes ^ code) <= 2)
        roots = simhash.merge_roots(roots, near, np.full(len(near), i))
    smallest = {r: min(i for i, q in zip(ids, roots) if q == r and i is not None) for r in set(roots.tolist())}
    expected = Counter((i, smallest[r]) for i, r in zip(ids, roots.tolist()))
    assert Counter((r.id, r.component_id) for r in rows) == expected
    kept = simhash.keep_one_of_each(made_up_documents(spark))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())
    assert kept.columns == made_up_documents(spark).columns


def test_unrelated_documents_without_own_ids_are_kept(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(8)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:]] + [(None, texts[0]), (7, texts[4])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(rows[:8])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | {100: 100, 101: 100}


def test_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_WORDS", 4000)
    monkeypatch.setattr(repeats, "SUBTREE_SUFFIXES", 3000)
    rows = [r for r in made_up_rows() if r[0] is not None]
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        found = words(text)
        for i in range(len(found) - 12):
            first.setdefault(tuple(found[i : i + 13]), doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        found, gone = words(text), set()
        for i in range(len(found) - 12):
            if first[tuple(found[i : i + 13])] < doc_id:
                gone |= set(range(i, i + 13))
        expected[doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)] += 1
    result = repeats.remove_repeats(made_up_documents(spark)).where("doc_id is not null").collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words(r.text))) for r in result) == expected


def test_leaks_in_any_order(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    moved = "eta theta iota kappa LAMBDA, mu! and then alpha beta gamma delta epsilon zeta"
    documents = spark.createDataFrame(
        [(1, f"so {item} it is"), (2, moved), (3, "alpha beta gamma delta epsilon and nothing else"), (4, None), (5, "hi")],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, ""), (12, "hi")], "item_id long, text string")
    found = {(r.id, r.item_id): r for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9), (5, 12)}
    assert (found[1, 9].n_tiles, found[2, 9].n_tiles, found[2, 9].covered_words) == (1, 2, 12)
    kept = decontaminate.drop_leaked_documents(documents, benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_boilerplate_lines_but_not_copies(spark):
    def text(i, n=30):
        return " ".join(f"w{i}x{k}" for k in range(n))

    banner = " ".join(f"banner{k}" for k in range(40))
    rows = [(i, f"{text(i, 25)}\n{banner}", "a") for i in range(30)]
    rows += [(100 + i, f"{text(5000)}\n{text(5001)}\n{text(5002)}", "b") for i in range(30)]
    rows += [(200, f"{text(200)}\n{banner}", "b"), (201, "short", "b"), (202, None, None)]
    verdicts = quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20
    ).collect()
    kept = {r.id for r in verdicts if r.kept}
    assert kept == {*range(100, 130), 200}
    assert {r.removed_words for r in verdicts if r.id < 30} == {40}


def test_boilerplate_of_pages_that_share_many_lines(spark):
    shared = [" ".join(f"menu{j}x{k}" for k in range(10)) for j in range(8)]
    rows = [(i, "\n".join([*shared, *(f"own{i}x{k} line" for k in range(4))]), "a") for i in range(60)]
    rows += [(100 + i, "\n".join(f"page{j} " + "copied " * j for j in range(8)), "b") for i in range(60)]
    verdicts = quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20, max_repeated_percent=100
    ).collect()
    assert {(r.id < 100, r.removed_words, r.kept) for r in verdicts} == {(True, 80, False), (False, 0, True)}


def test_boilerplate_limit_follows_the_size_of_a_host(spark):
    banner = " ".join(f"banner{k}" for k in range(40))

    def pages(host, size):
        own = [" ".join(f"{host}{i}x{k}" for k in range(25)) for i in range(size)]
        return [(f"{host}{i}", f"{text}\n{banner}" if i % 10 == 0 else text, host) for i, text in enumerate(own)]

    documents = spark.createDataFrame(pages("a", 40) + pages("b", 400), "doc_id string, text string, source string")
    for share, rejected in ((0.05, 44), (0.2, 0)):
        verdicts = quality.judge_documents(documents, max_documents=3, max_share=share)
        assert verdicts.where("not kept").count() == rejected


def test_pages_made_only_of_shared_lines(spark):
    rng = random.Random(4)
    menu = [" ".join(f"menu{j}x{k}" for k in range(10)) for j in range(40)]
    rows = [(i, "\n".join(rng.sample(menu, 8)), "a") for i in range(400)]
    rows += [(1000 + i, "\n".join(menu[:8]), "b") for i in range(400)]  # copies of one page
    verdicts = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.id < 1000, r.removed_words, r.kept) for r in verdicts} == {(True, 80, False), (False, 0, True)}


def test_kept_documents_lose_their_boilerplate_lines(spark):
    banner = "Subscribe  to our\tnewsletter"
    own = [f"{' '.join(f'w{i}x{k}' for k in range(30))}\n\n" for i in range(60)]
    rows = [(i, f"{banner if i % 2 else banner.lower()}\n{text}{banner}\nend{i}", "a", "b") for i, text in enumerate(own)]
    rows += [(100, own[0] + "no banner", "a", "b"), (101, "short", "a", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, id string")
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns
    expected = {i: f"{text}end{i}" for i, text in enumerate(own)} | {100: own[0] + "no banner"}
    assert {r.doc_id: r.text for r in kept.collect()} == expected


def plain_measures(text):
    text = text or ""
    found = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_equal_plain_ones():
    rng = random.Random(6)
    texts = [r[1] for r in made_up_rows()]
    texts += ["".join(rng.choices("ab#*<é🙂 \n\t\r", k=rng.randint(0, 400))) for _ in range(300)]
    found = quality.measure_texts(pa.array(texts, pa.string()))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(found[n].to_pylist() for n in names))) == [plain_measures(t) for t in texts]


def test_empty_tables(spark):
    empty = no_documents(spark)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        quality.keep_good_documents(empty),
        simhash.keep_one_of_each(empty),
        repeats.remove_repeats(empty),
        decontaminate.drop_leaked_documents(empty, benchmark),
    ]
    assert [r.count() for r in results] == [0, 0, 0, 0]
    assert decontaminate.find_leaks(made_up_documents(spark), benchmark).count() == 0
