"""Mixing against clamping the sources one by one, and the mixed texts themselves."""

from collections import Counter, defaultdict

from sensorlens.llm import mixing
from tests.llm.texts import made_up_documents, made_up_rows, no_documents, words


def plain_targets(sizes, weights, max_epochs, budget):
    """Clamp the sources that get too much, share the rest again, until none does."""
    targets, free = {}, {s for s in sizes if weights.get(s, 0) > 0 and sizes[s]}
    while free:
        left = budget - sum(targets.values())
        shares = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if shares[s] >= max_epochs * sizes[s]}
        if not full:
            targets |= shares
            break
        targets |= {s: max_epochs * sizes[s] for s in full}
        free -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def weights_table(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def test_targets(spark):
    for sizes in ([10, 20, 3000, 4, 0, 50], [1, 1, 1, 1, 1, 10**6], [5] * 6):
        rows = [(str(i), n, float(i % 3 + 1)) for i, n in enumerate(sizes)] + [("none", 40, None), ("zero", 7, 0.0)]
        table = spark.createDataFrame(rows, "source string, source_size long, weight double")
        expected = {s: n for s, n, _ in rows}, {s: w for s, _, w in rows if w}
        for epochs, budget in ((3, None), (1.5, 100.0), (2, 1e9)):
            found = {r.source: r.target for r in mixing.share_budget(table, epochs, budget).collect()}
            plain = plain_targets(*expected, epochs, budget or sum(n for _, n, _ in rows))
            assert all(abs(found[s] - plain[s]) < 1e-6 * (1 + plain[s]) for s in plain)


def test_words_taken_meet_the_targets(spark):
    weights = {"host0": 1.0, "host1": 5.0, None: 2.0}
    mixed = mixing.mix_sources(made_up_documents(spark), weights_table(spark, weights)).collect()
    assert Counter((r.id, r.size) for r in mixed) == Counter((r[0], len(words(r[1]))) for r in made_up_rows())
    taken, sizes, targets = Counter(), Counter(), {}
    for row in mixed:
        taken[row.source_size] += row.taken
        sizes[row.source_size] += row.size
        targets[row.source_size] = row.target
        assert 0 <= row.taken <= 3 * row.size
    assert all(size == total for size, total in sizes.items()) and len(sizes) == 3
    assert all(abs(taken[s] - targets[s]) <= 3 for s in targets)  # equal rows share the rest in whole words
    again = mixing.mix_sources(made_up_documents(spark).repartition(5), weights_table(spark, weights)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))


def test_mixed_texts_hold_the_words_taken(spark):
    weights = weights_table(spark, {"host0": 3.0, "host1": 1.0, None: 1.0})
    documents = made_up_documents(spark)
    taken = defaultdict(int)
    for row in mixing.mix_sources(documents, weights, seed=4).collect():
        taken[row.id] += row.taken
    texts = mixing.mixed_texts(documents, weights, seed=4)
    assert texts.columns == documents.columns
    found, originals = Counter(), defaultdict(list)
    for r in made_up_rows():
        originals[r[0]].append(words(r[1]))
    for row in texts.collect():
        found[row.doc_id] += len(words(row.text))
        assert any(o[: len(words(row.text))] == words(row.text) for o in originals[row.doc_id])
    assert found == Counter({i: n for i, n in taken.items() if n})


def test_many_equal_rows_give_equal_parts(spark):
    rows = [(None, "a b c d e f g h i j", "x")] * 1000 + [(1, "a b", "y")] * 10
    mixed = mixing.mix_sources(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), weights_table(spark, {"x": 1.0}), budget=4567
    )
    assert Counter((r.id, r.taken) for r in mixed.collect()) == {(None, 4): 1000, (1, 0): 10}


def test_empty_tables(spark):
    assert mixing.mix_sources(no_documents(spark), weights_table(spark, {"x": 1.0})).count() == 0
    assert mixing.mixed_texts(no_documents(spark), weights_table(spark, {"x": 1.0})).count() == 0
