"""Dashboard reports and filters on small scored tables built in the test (made-up readings)."""

import datetime as dt

import pytest

from sensorlens.operators import filters, reports, stations

SCORED_SCHEMA = (
    "source_file string, line_no int, station_id bigint, unit_id bigint, ts timestamp_ntz, co double, c6h6 double, "
    "nox double, no2 double, t double, rh double, ah double, hour int, dayofweek int, month int, is_anomaly int, "
    "label string, anomaly_score double, pca_1 double, pca_2 double"
)


def reading(line, ts, score, co=1.0, station=1, unit=10):
    flag = 1 if score > 0 else 0
    return ("f.csv", line, station, unit, ts, co, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, ts.hour, ts.weekday(), ts.month,
            flag, "anomalous" if flag else "normal", score, 0.0, 0.0)


def table(spark, rows):
    return spark.createDataFrame(rows, SCORED_SCHEMA)


def test_filters_edges(spark):
    rows = [
        reading(1, dt.datetime(2005, 1, 31, 23), -0.1),
        reading(2, dt.datetime(2005, 2, 1, 0), 0.2),
        reading(3, dt.datetime(2004, 3, 5, 7), 0.0),
        reading(4, dt.datetime(2005, 3, 5, 9), -0.05),
    ]
    df = table(spark, rows)
    def keys(d):
        return sorted(r["line_no"] for r in d.collect())

    assert keys(df.where(filters.in_period("2005-01-01", "2005-01-31"))) == [1]
    assert keys(df.where(filters.in_period(None, "2005-01-31"))) == [1, 2, 3, 4]
    assert keys(df.where(filters.in_labels([]))) == []
    assert keys(df.where(filters.in_months([3]))) == [3, 4]
    assert keys(df.where(filters.in_hours(9, 7))) == []
    assert keys(df.where(filters.score_at_least(-0.05))) == [2, 3, 4]
    assert keys(filters.anomalies_only(df)) == [2]
    assert keys(filters.filter_readings(df, months=[3], hours=(7, 8))) == [3]


def test_summaries_and_groups(spark):
    rows = [reading(i, dt.datetime(2004, 3, 1, i % 3), 0.1 if i == 0 else -0.1) for i in range(6)]
    rows.append(reading(9, dt.datetime(2005, 3, 2, 1), 0.3))
    df = table(spark, rows)
    assert tuple(reports.anomaly_summary(df).collect()[0]) == (7, 2, pytest.approx(200 / 7))
    assert tuple(reports.anomaly_summary(df.where("false")).collect()[0]) == (0, 0, 0.0)
    hours = {r["hour"]: r["n_anomalies"] for r in reports.anomalies_by_hour(df).collect()}
    assert hours == {0: 1, 1: 1, 2: 0}
    month = reports.anomalies_by_month(df).collect()
    assert [tuple(r) for r in month] == [(3, "Mar", 2, 7, 28.57)]
    dist = [tuple(r) for r in reports.class_distribution(df).collect()]
    assert dist == [("normal", 5, pytest.approx(5 / 7)), ("anomalous", 2, pytest.approx(2 / 7))]


def test_histograms(spark):
    rows = [reading(i, dt.datetime(2004, 3, 1), 0.0, co=float(v)) for i, v in enumerate([0, 1, 2, 3, 4, 10])]
    rows.append(reading(99, dt.datetime(2004, 3, 1), 0.0, co=None))
    df = table(spark, rows)
    h = reports.sensor_histograms(df, ["co", "c6h6"], bins=5).collect()
    co = [(r["bin"], r["n"]) for r in h if r["variable"] == "co"]
    assert co == [(0, 2), (1, 2), (2, 1), (4, 1)]
    assert sum(n for _, n in co) == 6
    const = [tuple(r)[1:] for r in h if r["variable"] == "c6h6"]
    assert const == [(0, 2.0, 2.0, 7)]


def test_box_stats_and_outliers(spark):
    rows = [reading(i, dt.datetime(2004, 3, 1), -0.1, co=float(v)) for i, v in enumerate([1, 2, 3, 10])]
    rows += [reading(10 + i, dt.datetime(2004, 3, 1), 0.1, co=float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 100])]
    df = table(spark, rows)
    box = {r["label"]: tuple(r)[1:] for r in reports.box_stats(df, "co").collect()}
    assert box["normal"] == (4, 1.5, 2.5, 6.5, 1.0, 10.0, 0)
    assert box["anomalous"] == (8, 2.5, 4.5, 6.5, 1.0, 7.0, 1)
    out = [(r["label"], r["co"], r["side"]) for r in reports.box_outliers(df, "co").collect()]
    assert out == [("anomalous", 100.0, "high")]


def test_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (4.0, 3.0, 5.0), (None, 9.0, 5.0)], "x double, y double, k double")
    got = {(r["var_x"], r["var_y"]): (r["n_pairs"], r["corr"]) for r in reports.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert len(got) == 9
    assert got[("x", "y")] == (3, pytest.approx(0.981981, abs=1e-6)) and got[("y", "x")][1] == pytest.approx(0.981981, abs=1e-6)
    assert got[("x", "k")][1] is None and got[("k", "k")][1] is None


def test_describe(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, 4.0), (10.0, None)], "co double, nox double")
    d = {r["variable"]: tuple(r)[1:] for r in reports.describe_sensors(df, ["co", "nox", "t"]).collect()}
    assert d["co"] == (4, 4.0, 4.082, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert d["nox"] == (1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)


def test_top_anomalies_ranks(spark):
    rows = [reading(i, dt.datetime(2004, 3, 1, 10, 30), s) for i, s in enumerate([0.3, 0.1, 0.3, -0.2, 0.00001])]
    df = table(spark, rows)
    top = reports.top_anomalies(df, 2).collect()
    assert [(r["rank"], r["line_no"], r["ts"]) for r in top] == [(1, 0, "01/03/2004 10:30"), (2, 2, "01/03/2004 10:30")]
    assert reports.top_anomalies(df, 50).count() == 4
    assert reports.top_anomalies(df, 0).count() == 0


def test_city_keys(spark):
    st = spark.createDataFrame(
        [(1, "A", " Valmora  ", "Traffic", None), (2, "B", "VALMORA", "background ", dt.date(2005, 1, 1))],
        "station_id bigint, station_code string, city string, site_type string, removed_on date",
    )
    cat = {r["station_id"]: tuple(r)[2:] for r in stations.station_catalog(st).collect()}
    assert cat == {1: ("valmora", "traffic", True), 2: ("valmora", "background", False)}
    rows = [reading(1, dt.datetime(2004, 3, 1), 0.1, station=1), reading(2, dt.datetime(2004, 3, 1), -0.1, station=2),
            reading(3, dt.datetime(2004, 3, 1), -0.1, station=3)]
    by_city = {r["city_key"]: tuple(r)[1:4] for r in stations.anomalies_by_city(table(spark, rows), st).collect()}
    assert by_city == {"valmora": (2, 2, 1), None: (1, 1, 0)}
