"""Jobs whose result is not fixed by SQL: checked against brute force, rank bounds or their purpose."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.jobs import JOBS
from sensorlens.plans.common import scored_with_z, stored_model
from sensorlens.schema import SENSORS


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def ranks_ok(sorted_values, value, p, tol):
    lo = np.searchsorted(sorted_values, value, side="left")
    hi = np.searchsorted(sorted_values, value, side="right") - 1
    target = p * (len(sorted_values) - 1)
    return lo - tol <= target <= hi + tol


def test_approx_threshold_rank_and_exact_count(spark, small):
    row = JOBS["approx_fit_threshold"](spark, small).collect()[0]
    raw = np.sort(np.array([r[0] for r in JOBS["isolation_scores"](spark, small).select("raw_score").collect()]))
    assert row["n_rows"] == len(raw)
    assert ranks_ok(raw, row["threshold"], 0.97, 0.001 * len(raw))
    assert row["n_flagged"] == int((raw > row["threshold"]).sum())


def test_approx_quantile_jobs(spark, small):
    scored = JOBS["score_readings"](spark, small).toPandas()
    for r in JOBS["approx_score_quantiles"](spark, small).collect():
        vals = np.sort(scored.loc[scored["label"] == r["label"], "anomaly_score"].to_numpy())
        assert r["n"] == len(vals)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert ranks_ok(vals, r[name], p, 0.01 * len(vals))
    for r in JOBS["approx_describe_sensors"](spark, small).collect():
        vals = np.sort(scored[r["variable"]].dropna().to_numpy())
        assert r["count"] == len(vals) and r["min"] == vals[0] and r["max"] == vals[-1]
        assert r["mean"] == pytest.approx(vals.mean()) and r["std"] == pytest.approx(vals.std(ddof=1))
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert ranks_ok(vals, r[name], p, 0.01 * len(vals))


def test_silhouette_sample_close_to_all_rows(spark, small):
    got = JOBS["silhouette_score"](spark, small).collect()[0]
    z, zc = scored_with_z(spark, small)
    pdf = z.select("is_anomaly", *zc).toPandas()
    X, y = pdf[zc].to_numpy(), pdf["is_anomaly"].to_numpy()
    d = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(axis=2))
    s = np.zeros(len(X))
    for i in range(len(X)):
        same = y == y[i]
        if same.sum() > 1:
            a = d[i, same].sum() / (same.sum() - 1)
            b = d[i, ~same].mean()
            s[i] = (b - a) / max(a, b)
    assert got["n_sample"] == min(2000, len(X))
    assert got["silhouette"] == pytest.approx(s.mean(), abs=0.05)


def test_fit_pca_matches_numpy(spark, small):
    rows = JOBS["fit_pca"](spark, small).collect()
    m = stored_model(spark, small)
    clean = JOBS["clean_readings"](spark, small).toPandas()
    X = np.column_stack([(clean[f].fillna(med) - mu) / sc for f, med, mu, sc in zip(m.features, m.medians, m.means, m.scales)])
    vals, vecs = np.linalg.eigh(np.cov(X, rowvar=False, bias=True))
    order = np.argsort(vals)[::-1]
    for k in (1, 2):
        axis = vecs[:, order[k - 1]]
        axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
        got = {r["feature"]: r for r in rows if r["component"] == k}
        assert np.allclose([got[f]["loading"] for f in m.features], axis, atol=1e-8)
        assert got["co"]["ratio"] == pytest.approx(vals[order[k - 1]] / vals.sum())
        assert np.allclose([got[f]["mean"] for f in m.features], X.mean(axis=0), atol=1e-9)


def test_seeded_sample_job(spark, small):
    a = JOBS["seeded_sample"](spark, small)
    rows = a.collect()
    n = JOBS["score_readings"](spark, small).count()
    assert len(rows) == min(2000, n) == len({(r["source_file"], r["line_no"]) for r in rows})
    assert sorted(map(tuple, rows)) == sorted(map(tuple, JOBS["seeded_sample"](spark, small).collect()))


def test_station_detectors_flag_about_their_share(spark, small):
    out = JOBS["fit_station_detectors"](spark, small)
    per = out.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), F.sum("is_anomaly").alias("k"), F.countDistinct("threshold").alias("t"))
    for r in per.collect():
        assert r["t"] == 1
        assert r["k"] <= 0.03 * r["n"] + 1
    assert out.count() == JOBS["clean_readings"](spark, small).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_station_ranges_are_near_the_exact_ones(spark, data_root, folder):
    data_dir = str(data_root / folder)
    values = {}
    for r in JOBS["clean_readings"](spark, data_dir).collect():
        for sensor in SENSORS:
            if r[sensor] is not None:
                for station in {r["station_id"], None}:
                    values.setdefault((station, sensor), []).append(r[sensor])
    ranges = {(r["station_id"], r["variable"]): r for r in JOBS["approx_station_ranges"](spark, data_dir).collect()}
    assert ranges.keys() == values.keys()
    for key, r in ranges.items():
        v = sorted(values[key])
        assert r["n"] == len(v)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert q in v and ranks_ok(v, q, p, 1 + 0.01 * len(v))
        assert r["lower_fence"] == r["q1"] - 1.5 * (r["q3"] - r["q1"])
        assert r["n_outliers"] == sum(x < r["lower_fence"] or x > r["upper_fence"] for x in v)


def test_logger_files_give_every_line_with_characters(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    files = spark.read.parquet(f"{data_dir}/logger_csv_files.parquet").collect()
    expected = set()
    for f in files:
        lines = bytes(f["content"]).decode("utf-8-sig").replace("\r\n", "\n").split("\n")
        if {"Date", "Time"} <= set(lines[0].split(";")):
            expected |= {(f["path"], n) for n, line in enumerate(lines, start=1) if n > 1 and line}
    got = [(r["source_file"], r["line_no"]) for r in JOBS["logger_csv_ingest"](spark, data_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
