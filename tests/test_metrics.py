"""Separation metrics and principal axes on a hand-sized, made-up two-class case."""

import numpy as np
import pytest

from sensorlens.operators import evaluation, features

POINTS = [(0, 0.0, 0.0), (0, 0.0, 2.0), (0, 2.0, 0.0), (0, 2.0, 2.0), (1, 7.0, 9.0), (1, 13.0, 17.0)]


def frame(spark, points=POINTS):
    return spark.createDataFrame([(f"r{i}", c, x, y) for i, (c, x, y) in enumerate(points)], "key string, cls int, x double, y double")


def test_silhouette_and_davies_bouldin(spark):
    df = frame(spark)
    n, s = evaluation.silhouette(df, ["x", "y"], "cls", n=2000, seed=42, key_cols=["key"])
    assert n == 6 and s == pytest.approx(0.649566, abs=1e-6)
    counts, db = evaluation.davies_bouldin(df, ["x", "y"], "cls")
    assert counts == {0: 4, 1: 2} and db == pytest.approx(0.427614, abs=1e-6)


def test_one_class_gives_null(spark):
    df = frame(spark, POINTS[:4])
    assert evaluation.silhouette(df, ["x", "y"], "cls", key_cols=["key"])[1] is None
    assert evaluation.davies_bouldin(df, ["x", "y"], "cls")[1] is None


def test_seeded_sample_is_repeatable_and_layout_free(spark):
    df = spark.createDataFrame([(f"k{i}", i % 2) for i in range(5000)], "key string, cls int")
    a = {r["key"] for r in evaluation.seeded_sample(df.repartition(7), 300, 42, ["key"]).collect()}
    b = {r["key"] for r in evaluation.seeded_sample(df.coalesce(1), 300, 42, ["key"]).collect()}
    c = {r["key"] for r in evaluation.seeded_sample(df, 300, 43, ["key"]).collect()}
    assert a == b and len(a) == 300 and a != c
    assert evaluation.seeded_sample(df.limit(50), 300, 42, ["key"]).count() == 50


def test_pca_axes_ratios_and_projection(spark):
    df = frame(spark)
    means, axes, ratios = features.fit_pca(df, ["x", "y"])
    assert np.allclose(axes[0], [0.6, 0.8], atol=1e-9) and np.allclose(axes[1], [0.8, -0.6], atol=1e-9)
    assert ratios == pytest.approx([0.988827, 0.011173], abs=1e-6)
    loadings = [(axes[0][p], axes[1][p]) for p in range(2)]
    proj = df.where("key = 'r0'").select(*features.projection_columns(["x", "y"], means, loadings)).collect()[0]
    assert (proj["pca_1"], proj["pca_2"]) == (pytest.approx(-6.4), pytest.approx(-0.2))


def test_medians_and_scaler(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 5.0), (3.0, 5.0), (10.0, None)], "a double, b double")
    med = {r["feature"]: (r["n_values"], r["median"]) for r in features.fit_medians(df, ["a", "b"]).collect()}
    assert med == {"a": (4, 2.5), "b": (2, 5.0)}
    (ma, sa), (mb, sb) = features.fit_scaler(df, ["a", "b"], [2.5, 5.0])
    assert ma == 4.0 and sa == pytest.approx(3.535534, abs=1e-6)
    assert mb == 5.0 and sb == 1.0
    with pytest.raises(ValueError, match="c"):
        features.fit_medians(spark.createDataFrame([(None,)], "c double"), ["c"])
