"""Isolation forest: path constant, hand-built trees, vectorised walk against a plain walk, growth."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.functions.numeric import average_path_length
from sensorlens.operators import detector, forest
from sensorlens.operators.quantiles import exact_quantiles
from sensorlens.sources.model_store import DetectorModel, Forest


def test_average_path_length():
    assert average_path_length(1) == 0.0
    assert average_path_length(2) == 1.0
    assert average_path_length(5) == pytest.approx(2.327020, abs=1e-6)
    assert average_path_length(8) == pytest.approx(3.296252, abs=1e-6)
    assert average_path_length(256) == pytest.approx(10.244771, abs=1e-6)


def one_tree_model(threshold=0.0):
    # Root splits x at 50; its left child splits at 5.  psi = 8.
    rows = [(0, 0, 0, 50.0, 8), (0, 1, 0, 5.0, 7), (0, 2, None, None, 1), (0, 3, None, None, 5), (0, 4, None, None, 2)]
    f = Forest.from_rows(*zip(*rows))
    return DetectorModel(
        model_id="hand", features=("x",), medians=(0.0,), means=(0.0,), scales=(1.0,), pca_means=(0.0,),
        loadings=((1.0, 0.0),), forest=f, n_estimators=1, max_samples=8, psi=8, threshold=threshold,
    )


def test_hand_tree_scores(spark):
    model = one_tree_model()
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5, 6, 7, 100)], "x double")
    got = {r["x"]: (r["mean_path"], r["raw_score"]) for r in detector.isolation_scores(df, model).collect()}
    assert got[100.0] == (1.0, pytest.approx(0.810355, abs=1e-6))
    assert got[6.0][0] == pytest.approx(3.0) and got[6.0][1] == pytest.approx(0.532139, abs=1e-6)
    assert got[1.0][0] == pytest.approx(4.327020, abs=1e-6) and got[1.0][1] == pytest.approx(0.402564, abs=1e-6)
    raw = detector.isolation_scores(df, model)
    t03 = exact_quantiles(raw, "raw_score", [0.97]).collect()[0]["q0"]
    t25 = exact_quantiles(raw, "raw_score", [0.75]).collect()[0]["q0"]
    assert t03 == pytest.approx(0.751929, abs=1e-6) and t25 == pytest.approx(0.532139, abs=1e-6)
    for t, flagged in ((t03, [100.0]), (t25, [100.0])):
        m = DetectorModel(**{**model.__dict__, "threshold": t})
        rows = detector.detect_anomalies(df, m).where("is_anomaly = 1").collect()
        assert [r["x"] for r in rows] == flagged


def plain_walk(z, feature, cut, size, present):
    total = 0.0
    for t in range(feature.shape[0]):
        i, depth = 0, 0
        while feature[t, i] >= 0:
            c = cut[t, i]
            i = 2 * i + 1 if (not math.isnan(c) and z[feature[t, i]] <= c) else 2 * i + 2
            depth += 1
        total += depth + average_path_length(size[t, i])
    return total / feature.shape[0]


def test_vectorised_walk_matches_plain_walk(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(300, 3))
    rows = []
    for t in range(5):
        for node_id, f, c, s in forest.grow_tree(X[rng.choice(300, 64, replace=False)], np.random.default_rng(t), 6):
            rows.append((t, node_id, f, c, s))
    # Made-up damage of the kind stored models can carry: a split with a null cut and a leaf with a cut.
    rows = [(t, n, f, None if (t, n) == (0, 0) else c, s) for t, n, f, c, s in rows]
    rows = [(t, n, None if (t, n) == (1, 0) else f, c, s) for t, n, f, c, s in rows]
    fr = Forest.from_rows(*zip(*rows))
    got = forest.mean_path_lengths(X, fr.feature, fr.cut, fr.leaf_path(), fr.depth)
    want = [plain_walk(x, fr.feature, fr.cut, fr.size, fr.present) for x in X]
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_scoring_looks_up_leaves_instead_of_walking_levels():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(2000, 4))
    rows = [(t, *node) for t in range(6) for node in forest.grow_tree(X[: 8 if t == 3 else 900], np.random.default_rng(t), 10)]
    fr = Forest.from_rows(*zip(*rows))
    Z = np.vstack([X[:200], [[np.nan, 0, np.inf, -np.inf]], [[c] * 4 for c in fr.cut[:, 0]]])
    want = [plain_walk(z, fr.feature, fr.cut, fr.size, fr.present) for z in Z]
    for max_bytes, n_groups in ((1 << 30, 1), (1, 6)):
        tables = forest.leaf_tables(fr.feature, fr.cut, fr.leaf_path(), fr.depth, 4, max_bytes)
        assert len(tables) == n_groups and max(len(t.further) for t in tables) > 1
        assert np.allclose(forest._mean_paths(Z, tables), want, rtol=0, atol=1e-12)


def test_grow_tree_invariants():
    rng = np.random.default_rng(0)
    X = np.vstack([rng.normal(size=(255, 2)), [[50.0, 50.0]]])
    nodes = {n: (f, c, s) for n, f, c, s in forest.grow_tree(X, np.random.default_rng(5), 8)}
    assert nodes[0][2] == 256
    for n, (f, c, s) in nodes.items():
        if f is not None:
            assert nodes[2 * n + 1][2] + nodes[2 * n + 2][2] == s
        assert math.floor(math.log2(n + 1)) <= 8
    constant = forest.grow_tree(np.ones((10, 2)), np.random.default_rng(1), 4)
    assert constant == [(0, None, None, 10)]


def test_fit_detector_flags_planted_outliers_and_is_layout_independent(spark):
    rng = np.random.default_rng(11)
    normal = rng.normal(size=(500, 3))
    planted = np.array([[8.0, 8.0, 8.0], [-9.0, 7.0, 0.0], [0.0, -10.0, 9.0]])
    data = np.vstack([normal, planted])
    rows = [(f"k{i}", float(a), float(b), None if i % 97 == 0 else float(c)) for i, (a, b, c) in enumerate(data)]
    df = spark.createDataFrame(rows, "key string, a double, b double, c double")
    # max_samples above the row count: every tree sees every row, planted ones included.
    model = detector.fit_detector(df, ["key"], ["a", "b", "c"], n_estimators=50, max_samples=1024, contamination=0.01, seed=3)
    assert model.forest.n_trees == 50 and model.psi == len(rows)
    scored = detector.detect_anomalies(df.repartition(7), model)
    top = [r["key"] for r in scored.orderBy(F.desc("anomaly_score")).limit(3).collect()]
    assert set(top) == {"k500", "k501", "k502"}
    flagged = scored.where("is_anomaly = 1").count()
    assert 0 < flagged <= 0.01 * len(rows) + 1
    again = detector.detect_anomalies(df.coalesce(1), model).select("key", "anomaly_score")
    assert scored.select("key", "anomaly_score").exceptAll(again).count() == 0
    model2 = detector.fit_detector(df.repartition(3), ["key"], ["a", "b", "c"], n_estimators=50, max_samples=1024, contamination=0.01, seed=3)
    # Sums over partitions differ in their last bits, so cuts and threshold agree to rounding.
    a, b = model.forest, model2.forest
    assert np.array_equal(a.feature, b.feature) and np.array_equal(a.size, b.size)
    assert np.allclose(a.cut, b.cut, rtol=1e-9, atol=1e-12, equal_nan=True)
    assert model2.threshold == pytest.approx(model.threshold, abs=1e-9)


def test_missing_feature_is_named(spark):
    df = spark.createDataFrame([(1.0,)], "y double")
    with pytest.raises(ValueError, match="x"):
        detector.detect_anomalies(df, one_tree_model())


def test_trees_get_few_spare_candidates(spark):
    psi = spark.createDataFrame([(2,), (256,)], "psi int")
    few, many = (r[0] for r in psi.select(forest.enough_candidates(F.col("psi"))).collect())
    assert few > 2 and 256 + 7 * math.sqrt(many) < many < 2 * 256


def test_walk_keeps_only_nodes_that_rows_can_reach():
    rows = [(0, 0, 0, 1.0, 3), (0, 1, None, None, 1), (0, 2, 0, 2.0, 2), (0, 5, None, None, 1), (0, 6, None, None, 1), (1, 0, None, None, 3)]
    fr = Forest.from_rows(*zip(*rows))
    roots, feature, *_ = forest._linked_nodes(fr.feature, fr.cut, fr.leaf_path(), fr.depth)
    assert list(roots) == [0, 5] and len(feature) == len(rows)


def test_trees_of_a_group_grow_in_one_call(spark, capsys):
    rows = [(g, i, float(i * i % 37)) for g in (1, 2) for i in range(40)]
    z = spark.createDataFrame(rows, "g int, key int, x double")
    nodes = forest.grow_forest(z, ["x"], ["key"], n_estimators=3, max_samples=16, seed=1, by=["g"])
    roots = nodes.where("node_id = 0").collect()
    assert sorted((r["g"], r["tree_id"], r["size"]) for r in roots) == [(g, t, 16) for g in (1, 2) for t in range(3)]
    nodes.explain()
    assert re.search(r"FlatMapGroupsInPandas \[g#\d+\]", capsys.readouterr().out)
