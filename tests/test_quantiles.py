"""Exact quantiles by bracket narrowing, checked against NumPy, and sketch quantiles against rank bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.operators import quantiles
from sensorlens.operators.quantiles import approx_quantiles, exact_quantiles


def hazen(values, p):
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    h = min(max(n * p + 0.5, 1.0), n) - 1.0
    lo = int(np.floor(h))
    hi = min(lo + 1, n - 1)
    return x[lo] + (h - lo) * (x[hi] - x[lo])


def test_hand_cases(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 10)] + [(2, float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)], "g int, v double")
    lin = {r["g"]: (r["q1"], r["med"], r["q3"]) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], by=["g"], names=["q1", "med", "q3"]).collect()}
    assert lin[1] == (1.75, 2.5, 4.75) and lin[2] == (2.75, 4.5, 6.25)
    hz = {r["g"]: (r["q1"], r["q3"]) for r in exact_quantiles(df, "v", [0.25, 0.75], by=["g"], method="hazen", names=["q1", "q3"]).collect()}
    assert hz[1] == (1.5, 6.5) and hz[2] == (2.5, 6.5)


# sketches too small to be right, and brackets that are cut many times, into few parts
@pytest.mark.parametrize("sketch_size,ranked_at_once,parts", [(4096, 1 << 22, 65_536), (64, 1 << 22, 8), (300, 5, 4), (8, 1, 2)])
def test_matches_numpy_when_narrowing(spark, monkeypatch, sketch_size, ranked_at_once, parts):
    monkeypatch.setattr(quantiles, "BUCKETS", parts)
    settings = {"sketch_size": sketch_size, "ranked_at_once": ranked_at_once}
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=700), rng.integers(0, 5, size=300).astype(float), [1e9, -1e9]])
    groups = rng.integers(0, 3, size=len(values))
    rows = [(int(g), float(v)) for g, v in zip(groups, values)] + [(9, None), (9, 4.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    probs = [0.0, 0.03, 0.25, 0.5, 0.97, 1.0]
    got = exact_quantiles(df, "v", probs, by=["g"], **settings).collect()
    for r in got:
        vals = [v for g, v in rows if g == r["g"] and v is not None]
        assert r["n"] == len(vals)
        for i, p in enumerate(probs):
            assert r[f"q{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)
    hz = exact_quantiles(df, "v", [0.25, 0.75], by=["g"], method="hazen", **settings).collect()
    for r in hz:
        vals = [v for g, v in rows if g == r["g"] and v is not None]
        assert r["q0"] == pytest.approx(hazen(vals, 0.25)) and r["q1"] == pytest.approx(hazen(vals, 0.75))


def test_ranks_missed_by_a_bracket_are_looked_for_again(spark, monkeypatch):
    first = quantiles._first_brackets

    def misleading(values, keys, positions, probs, size):
        found = first(values, keys, positions, probs, size)
        return found.withColumn("_hi", F.col("_lo")) if size > 500 else found

    monkeypatch.setattr(quantiles, "_first_brackets", misleading)
    df = spark.range(20_001).selectExpr("CAST(id AS DOUBLE) AS v", "id % 2 AS g")
    assert exact_quantiles(df, "v", [0.25, 0.5]).collect()[0][:] == (20_001, 5000.0, 10_000.0)
    assert {r.g: r.q0 for r in exact_quantiles(df, "v", [0.5], by=["g"]).collect()} == {0: 10_000.0, 1: 10_000.0}


def test_infinite_values(spark):
    df = spark.createDataFrame([(float(v),) for v in ("-inf", 1, 2, 3, "inf")], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5, 1.0], ranked_at_once=1).collect()[0]
    assert tuple(row)[1:] == (1.0, 2.0, float("inf"))


def test_empty_and_all_null_groups(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0)], "g int, v double")
    got = exact_quantiles(df, "v", [0.5], by=["g"]).collect()
    assert [(r["g"], r["n"], r["q0"]) for r in got] == [(2, 1, 3.0)]
    assert exact_quantiles(df.where("g = 1"), "v", [0.5]).count() == 0


def test_sketch_rank_error(spark):
    rng = np.random.default_rng(3)
    values = rng.exponential(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = approx_quantiles(df, "v", [0.25, 0.5, 0.97], accuracy=1000).collect()[0]
    x = np.sort(values)
    for i, p in enumerate([0.25, 0.5, 0.97]):
        rank = int(np.searchsorted(x, row[f"q{i}"]))
        assert abs(rank - p * (len(x) - 1)) <= 0.01 * len(x)
        assert row[f"q{i}"] in set(values)


def test_values_are_counted_without_sorting_them(spark, capsys):
    values = spark.range(100).select(F.col("id").cast("double").alias("_v"))
    columns = "_q int, _lo double, _hi double, _ranks array<bigint>, _n bigint, _below bigint, _size bigint"
    brackets = spark.createDataFrame([(0, 40.0, 60.0, [49, 50], 100, None, 21)], columns)
    found = quantiles._split_brackets(values, brackets, [], F.col("_v"))
    assert sorted((r["_lo"], [x for x in r["_ranks"]]) for r in found.collect()) == [(49.0, [49]), (50.0, [50])]
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
