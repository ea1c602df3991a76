"""Causes, trailing thresholds, drift and calibration against plain NumPy versions."""

import datetime as dt
import functools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.functions.numeric import average_path_length
from sensorlens.jobs import JOBS
from sensorlens.operators import calibration, drift, thresholds
from sensorlens.operators.causes import anomaly_causes
from sensorlens.operators.detector import detect_anomalies, with_z
from sensorlens.plans.common import scored_table, stored_model
from sensorlens.schema import SENSORS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return str(data_root / request.param)


def expected_paths(forest):
    """A function of (tree, node) that works an expected path out from the leaves below."""

    @functools.cache
    def at(tree, node):
        if forest.feature[tree, node] < 0:
            return math.floor(math.log2(node + 1)) + average_path_length(forest.size[tree, node])
        below = [2 * node + 1, 2 * node + 2]
        sizes = [int(forest.size[tree, b]) for b in below]
        return sum(n * at(tree, b) for n, b in zip(sizes, below)) / sum(sizes)

    return at


def test_causes_add_up_along_each_walk(spark, folder):
    model = stored_model(spark, folder)
    forest, found = model.forest, {}
    for r in JOBS["anomaly_causes"](spark, folder).collect():
        found.setdefault((r.source_file, r.line_no), []).append(r)
    flagged = with_z(scored_table(spark, folder).where("is_anomaly = 1"), model).collect()
    assert len(found) == len(flagged) > 0
    expected = expected_paths(forest)
    roots = [expected(t, 0) for t in range(forest.n_trees)]
    for row in flagged:
        causes = sorted(found[row.source_file, row.line_no], key=lambda r: r.cause_rank)
        assert [r.cause_rank for r in causes] == list(range(1, len(model.features) + 1))
        assert [r.path_saved for r in causes] == sorted((r.path_saved for r in causes), reverse=True)
        assert all(r.value == row[r.feature] for r in causes)
        assert sum(r.path_saved for r in causes) == pytest.approx(np.mean(roots) - row.mean_path)
    for row in flagged[:5]:
        saved = dict.fromkeys(model.features, 0.0)
        for tree in range(forest.n_trees):
            node = 0
            while (f := forest.feature[tree, node]) >= 0:
                left = row[f"z_{model.features[f]}"] <= forest.cut[tree, node]
                child = 2 * node + (1 if left else 2)
                saved[model.features[f]] += expected(tree, node) - expected(tree, child)
                node = child
        for r in found[row.source_file, row.line_no]:
            assert r.path_saved == pytest.approx(saved[r.feature] / forest.n_trees, abs=1e-9)


def test_a_faulty_sensor_ranks_first(spark, data_root):
    """The faults are planted by the test."""
    folder = str(data_root / "sf0.001")
    normal = scored_table(spark, folder).where("is_anomaly = 0 AND anomaly_score < -0.1").limit(40)
    model = stored_model(spark, folder)
    for sensor, value in (("nox", 5000.0), ("t", -60.0)):
        broken = normal.select(*[F.lit(value).alias(c) if c == sensor else c for c in ("source_file", "line_no", *SENSORS)])
        flagged = detect_anomalies(broken, model).withColumn("is_anomaly", F.lit(1))
        first = anomaly_causes(flagged, model).where("cause_rank = 1")
        assert {r.feature for r in first.select("feature").distinct().collect()} == {sensor}


def test_trailing_thresholds_stay_near_their_rank(spark, folder):
    scores = [(r.day, r.raw_score) for r in scored_table(spark, folder).selectExpr("to_date(ts) AS day", "raw_score").collect()]
    rows = JOBS["trailing_thresholds"](spark, folder).collect()
    found = {(r.day, r.window_days): r for r in rows}
    first, last = min(scores)[0], max(scores)[0]
    n_expected = 0
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        for length in (7, 30, 90):
            own = np.sort([s for d, s in scores if day - dt.timedelta(days=length) < d <= day])
            if len(own):
                n_expected += 1
                row = found[day, length]
                assert row.n_rows == len(own)
                low, high = np.searchsorted(own, row.threshold), np.searchsorted(own, row.threshold, "right") - 1
                assert low <= high and low - 1 - 0.003 * len(own) <= 0.97 * (len(own) - 1) <= high + 1 + 0.003 * len(own)
    assert n_expected == len(rows)


def test_summaries_of_later_readings_are_added(spark):
    rows = spark.range(60_000).selectExpr(
        "timestamp_ntz '2004-03-01 00:00:00' + make_dt_interval(CAST(id % 40 AS INT)) AS ts",
        "CAST(abs(hash(id)) % 1000003 AS DOUBLE) AS raw_score", "id % 3 AS part",
    )  # made-up scores
    parts = [thresholds.daily_summaries(rows.where(F.col("part") == i)) for i in range(3)]
    found = thresholds.trailing_thresholds(parts[0].union(parts[1]).union(parts[2]), [5, 64]).collect()
    values = {}
    for r in rows.selectExpr("to_date(ts) AS day", "raw_score").collect():
        values.setdefault(r.day, []).append(r.raw_score)
    assert len(found) == 80
    for r in found:
        own = np.sort(np.concatenate([v for d, v in values.items() if r.day - dt.timedelta(days=r.window_days) < d <= r.day]))
        assert r.n_rows == len(own)
        assert abs(np.searchsorted(own, r.threshold) - 0.97 * (len(own) - 1)) <= 1 + 0.003 * len(own)


def plain_segments(values, size, cost):
    """Least (error plus boundary costs, segments, boundaries) over all splits."""
    best = None
    stack = [(0, [])]
    while stack:
        start, cuts = stack.pop()
        if len(values) - start >= size:
            parts = np.split(values, cuts)
            total = sum(((p - p.mean()) ** 2).sum() for p in parts) + cost * len(cuts)
            if best is None or (round(total, 9), len(cuts)) < (round(best[0], 9), len(best[1])):
                best = total, cuts
        stack += [(end, [*cuts, end]) for end in range(start + size, len(values) - size + 1)]
    return best[1]


def test_change_points_equal_trying_all_splits():
    rng = np.random.default_rng(5)
    for n in (1, 5, 6, 9, 14, 17):
        for _ in range(25):
            values = rng.normal(size=n) * 0.3 + np.repeat(rng.normal(size=3) * 2, math.ceil(n / 3))[:n]
            v = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
            expected = plain_segments(values, 3, 3 * v * math.log(n)) if n >= 6 else []
            assert drift.change_points(values, 3) == expected
    assert drift.change_points(np.full(50, 0.1)) == []


def test_planted_shift_is_found(spark):
    """Scores are made up: unit 3 drifts from the 61st day on, and all units see a swing in between."""
    days = spark.range(120).withColumnRenamed("id", "day")
    noise = F.pmod(F.hash("day", "unit_id"), F.lit(1000)) / 1e5
    swing = F.when(F.col("day").between(30, 50), 0.3).otherwise(0.0)
    shift = F.when((F.col("unit_id") == 3) & (F.col("day") >= 60), 0.05).otherwise(0.0)
    scored = days.join(spark.range(7).withColumnRenamed("id", "unit_id")).select(
        "unit_id",
        F.expr("timestamp_ntz '2004-03-01 05:00:00' + make_dt_interval(CAST(day AS INT))").alias("ts"),
        (noise + swing + shift).alias("anomaly_score"),
    )
    # one unit above the others also moves their median a little
    found = drift.drift_onsets(scored).where("abs(shift) > 0.01").collect()
    assert [(r.unit_id, r.onset_day) for r in found] == [(3, dt.date(2004, 4, 30))]
    assert found[0]["shift"] == pytest.approx(0.05, abs=0.005)


def test_calibration_equals_least_squares(spark, folder):
    from sensorlens.operators.cleaning import clean_readings
    from sensorlens.plans.common import landed

    clean = clean_readings(landed(spark, folder), {c: c for c in calibration.RESPONSES.values()}).toPandas()
    clean["m"] = clean["ts"].dt.year * 12 + clean["ts"].dt.month - 1
    found = {(r.unit_id, r.analyser, r.month_start): r for r in JOBS["calibrate_metal_oxide"](spark, folder).collect()}
    n_expected = 0
    for analyser, response in calibration.RESPONSES.items():
        usable = clean.dropna(subset=[analyser, response, "t", "rh"])
        for unit, own in usable.groupby("unit_id"):
            for month in sorted(own["m"].unique()):
                rows, later = own[own["m"].between(month - 2, month)], own[own["m"] == month + 1]
                if len(rows) < 30:
                    continue
                n_expected += 1
                got = found[unit, analyser, dt.date(month // 12, month % 12 + 1, 1)]
                X, Z = (np.column_stack([np.ones(len(d)), d[response], d["t"], d["rh"]]) for d in (rows, later))
                fit, _, rank, _ = np.linalg.lstsq(X, rows[analyser].to_numpy(), rcond=None)
                assert got.n_rows == len(rows) and rank == 4
                assert tuple(got)[4:8] == pytest.approx(fit, rel=1e-7)
                assert got.rmse == pytest.approx(math.sqrt(((X @ fit - rows[analyser]) ** 2).mean()))
                expected = math.sqrt(((Z @ fit - later[analyser]) ** 2).mean()) if len(later) else None
                assert got.next_rmse == (pytest.approx(expected) if len(later) else None)
    assert n_expected == len(found) > 0


def test_no_calibration_without_a_unique_fit(spark):
    """Made-up readings: a humidity probe that is stuck, and a temperature that follows the response."""
    rows = spark.range(80).selectExpr(
        "id % 2 AS unit_id", "timestamp_ntz '2004-05-01 00:00:00' + make_dt_interval(0, CAST(id AS INT)) AS ts",
        "1.0 * id AS co", "900.0 + id * id % 37 AS r", "if(id % 2 = 0, 7.1 * (id % 11), (900.0 + id * id % 37) / 3) AS t",
        "if(id % 2 = 0, 45.3, 1.0 * (id % 7)) AS rh",
    )
    found = calibration.calibrate(rows, {"co": "r"}).collect()
    assert sorted(tuple(r)[3:] for r in found) == [(40, *[None] * 6)] * 2
