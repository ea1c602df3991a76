"""Encoding, token counts, packing and model scores against the tokenizer libraries and brute force."""

import functools
import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlens.llm import bpe, packing, suffix_tree_model, token_counts
from sensorlens.llm.words import split_words
from tests.llm.texts import made_up_documents, made_up_rows, no_documents, words


def test_encoding_equals_the_library(spark):
    definition = bpe.read_definition("word_bpe_49k.json")
    library = Tokenizer.from_str(definition)
    encoded = [library.encode(r[1] or "", add_special_tokens=False).ids for r in made_up_rows()]
    expected = Counter((tuple(ids), library.decode(ids, skip_special_tokens=False)) for ids in encoded)
    rows = bpe.encode_documents(made_up_documents(spark), definition).collect()
    assert Counter((tuple(r.ids), r.decoded) for r in rows) == expected


def test_automaton_equals_merging_in_order():
    merges = [("a", "a"), ("a", "b"), ("aa", "ab"), ("b", "b."), ("a", "aa")]
    symbols = ["a", "b", "a.", "b."]
    vocabulary = {t: i for i, t in enumerate([*symbols, *(u + v for u, v in merges)])}
    automaton = bpe.TokenAutomaton(vocabulary, merges, ".")
    for code in range(2, 1 << 9):
        word = bin(code)[3:].replace("0", "a").replace("1", "b")
        tokens = [*word[:-1], word[-1:] + "."]
        for u, v in merges:
            i = 0
            while i < len(tokens) - 1:
                if (tokens[i], tokens[i + 1]) == (u, v):
                    tokens[i : i + 2] = [u + v]
                i += 1
        assert automaton.encode(word) == [vocabulary[t] for t in tokens] or not word


def test_token_counts_equal_the_library(spark):
    definition = bpe.read_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    expected = Counter(
        (len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in made_up_rows()
    )
    rows = token_counts.count_tokens(made_up_documents(spark), definition).collect()
    assert Counter((r.n_bytes, r.n_tokens) for r in rows) == expected


def test_packing_loses_no_token(spark):
    ranks = packing.read_ranks("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    documents = made_up_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    found = defaultdict(dict)
    for row in packing.pack_documents(documents, ranks, row_tokens=500).collect():
        ids, positions = (np.frombuffer(x, "<i4").tolist() for x in (row.input_ids, row.position_ids))
        assert len(ids) == len(positions) == 500 and row.cu_seqlens[-1] == row.n_tokens
        for i, (doc, start) in enumerate(zip(row.doc_ids, row.doc_starts)):
            a, b = row.cu_seqlens[i : i + 2]
            found[doc][start] = ids[a:b]
            assert positions[a:b] == list(range(b - a))
    for doc_id, text in {r[0]: r[1] for r in made_up_rows() if r[0] is not None}.items():
        parts = [t for start in sorted(found[doc_id]) for t in found[doc_id][start]]
        assert parts == [*library.encode_ordinary(text or ""), len(ranks)]


def test_best_fit_decreasing():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 101, 400)
    expected, rooms = [], []
    for at in np.argsort(-sizes, kind="stable"):
        fitting = [room for room in rooms if room >= sizes[at]]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 100) - sizes[at])
    expected = sorted(100 - r for r in rooms)
    assert sorted(sum(sizes[i] for i in row) for row in packing.pack_best_fit(sizes, 100)) == expected


def test_base_scores_and_held_out_gain(spark):
    rows = made_up_rows()
    known = [(i, words((t or "").lower() if (t or "").isascii() else t), i is not None and zlib.crc32(str(i).encode()) % 5 == 1)
             for i, t, *_ in rows if t is None or t.isascii() or t == t.lower()]
    documents = made_up_documents(spark).where("text is null or text = lower(text) or text rlike '^[\\\\x00-\\\\x7F]*$'")
    counts = Counter(w for _, found, held in known if not held for w in [*found, None])
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter()
    for doc_id, found, held in known:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in [*found, None])
        expected[doc_id, held, len(found) + 1, sum(counts[w] > 0 for w in [*found, None]), round(base, 4)] += 1
    result = suffix_tree_model.score_texts(documents).collect()
    assert Counter((r.id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in result) == expected
    assert all(r.score < 0 for r in result)


def test_context_helps_on_held_out_texts(spark, data_root):
    scores = suffix_tree_model.document_scores(spark, str(data_root / "sf0.01"))
    base, score = scores.where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base


def brute_force_scores(texts, held_out, frequent, common):
    """{text: score} from a suffix tree in dictionaries, learned from `texts`; of equally frequent words the smaller hash is first."""
    end = None
    count = Counter(w for t in texts for w in [*words(t), end])
    mass = sum(count.values()) + 0.5 * (len(count) + 1)
    spelled = [w for w in count if w is not end]
    codes = split_words(pa.array(spelled)).hashes().view(np.int64).tolist()
    ranked = [w for _, _, w in sorted((-count[w], c, w) for w, c in zip(spelled, codes))]
    top, hot = {end, *ranked[:frequent]}, {end, *ranked[:common]}
    base = {w: (count[w] + 0.5) / mass for w in count}
    rare = 1 - sum(base[w] for w in top)
    equal = {w: base[w] if w in top else rare / (len(count) - len(top)) for w in count}
    of_kind = {w: base[w] for w in top} | {"rare words": rare}
    follows = defaultdict(Counter)
    runs = {}
    for t in texts + held_out:
        found = [end, end, end, *words(t), end]
        runs[t] = [((found[i - 1], found[i - 2], found[i - 3]), found[i]) for i in range(3, len(found))]
    for context, w in (run for t in texts for run in runs[t]):
        for depth in (1, 2, 3):
            follows[context[:depth]][w] += 1

    def diverges(counts, prior):
        n, k = sum(counts.values()), len(counts)
        return n > 1 and sum(c * math.log((c - 1 + k * prior(w)) / (n - 1 + k) / prior(w)) for w, c in counts.items()) > 0

    @functools.cache
    def common_ratios(word):
        kinds = Counter()
        for w, c in follows[word,].items():
            kinds[w if w in top else "rare words"] += c
        n, k = sum(kinds.values()), len(kinds)
        state = diverges(kinds, of_kind.get)
        return {w: (kinds[w] + k * p) / (n + k) / p if state else 1 for w, p in of_kind.items()}

    @functools.cache
    def is_state(context):
        return diverges(follows[context], lambda w: chance(context[:-1], w, equal))

    def chance(context, word, root):
        if not context:
            return root.get(word, 0.5 / mass)
        if len(context) == 1 and context[0] in hot:
            return root.get(word, 0.5 / mass) * common_ratios(context[0])[word if word in top else "rare words"]
        shorter = chance(context[:-1], word, root)
        if not is_state(context):
            return shorter
        counts = follows[context]
        return (counts[word] + len(counts) * shorter) / (sum(counts.values()) + len(counts))

    return {t: sum(math.log10(chance(c, w, base)) for c, w in found) for t, found in runs.items()}


def test_scores_equal_a_plain_suffix_tree(spark):
    rng = random.Random(11)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)]
    phrases = [rng.choices(vocabulary, k=rng.randint(2, 6)) for _ in range(60)]
    texts = ["", *(" ".join(w for p in rng.choices(phrases, k=rng.randint(1, 30)) for w in p) for _ in range(100))]
    texts += ["never seen before", "w1 never w1"]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    learned, held_out = ([t for t, h in zip(texts, held) if h == side] for side in (False, True))
    expected = brute_force_scores(learned, held_out, frequent=30, common=4)
    # few numbered words and small parts, so that rare words and many parts take part
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = suffix_tree_model.score_texts(rows, frequent=30, common=4, part_runs=500).collect()
    assert sorted(r.id for r in found) == list(range(len(texts))) and any(held)
    for row in found:
        assert row.held_out == held[row.id] and math.isclose(row.score, expected[texts[row.id]], rel_tol=1e-5)


def test_growing_a_large_part_takes_little_memory():
    rng = np.random.default_rng(5)
    n, half = 500_000, np.uint64(32)
    last, second, third, word = (rng.zipf(1.3, n).clip(1, 60_000).astype(np.uint64) - np.uint64(1) for _ in range(4))
    (near, far), counts, _ = suffix_tree_model.grouped_rows([last << half | second, third << half | word], np.ones(n))
    words = suffix_tree_model.Frequencies(n, 1, last[:0], np.full(65_536, 1 / 65_536), 0, n, common=64)
    ratios = np.ones((65, 65_536), np.float32)
    tracemalloc.start()
    own, shared = suffix_tree_model.state_chances(near, far, counts, words, ratios)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * len(near)
    expected = suffix_tree_model.context_chances(near, far, counts, words, ratios)
    assert np.array_equal(own, expected[0].astype(np.float32)) and np.array_equal(shared, expected[1].astype(np.float32))


def test_empty_tables(spark):
    empty = no_documents(spark)
    assert bpe.encode_documents(empty, bpe.read_definition("word_bpe_49k.json")).count() == 0
    assert token_counts.count_tokens(empty, bpe.read_definition("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(empty, packing.read_ranks("byte_bpe_50k.tiktoken")).count() == 0
    assert suffix_tree_model.score_texts(empty).count() == 0
