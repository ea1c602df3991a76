"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import decimal
import math

import duckdb
import pytest

from sensorlens.jobs import JOBS
from sensorlens.oracle import oracle_sql

TABLES = ("raw_readings", "stations", "reviews", "workbook_files", "model_features", "model_nodes", "model_params")
ORDERED = {"class_distribution", "sensor_time_series", "anomaly_table", "top_anomalies", "export_anomaly_csv", "anomalies_by_month", "anomalies_by_hour"}
SQL = oracle_sql()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _connect(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


# The odd tables (nulls, repeated rows and keys, damaged model nodes) run a subset covering every stage.
ODD_JOBS = {
    "dedupe_deliveries", "quarantine_bad_lines", "clean_readings", "drop_empty_lines", "delivery_quality_report",
    "late_arrival_report", "station_catalog_clean", "current_reviews", "save_and_reload_model", "score_readings",
    "anomalies_by_city", "box_stats", "describe_sensors", "anomaly_episodes", "review_agreement", "monthly_threshold_review",
    "corroborated_anomalies", "colocated_unit_drift", "calibrate_threshold",
    "fill_sensor_gaps", "unit_normal_ranges",
}
CASES = [("sf0.001", j) for j in sorted(n for n in SQL if n in JOBS)] + [("odd", j) for j in sorted(ODD_JOBS)]


@pytest.mark.parametrize("folder,job", CASES)
def test_job_matches_sql(spark, data_root, folder, job):
    data_dir = str(data_root / folder)
    con = _connect(data_dir)
    expected = con.execute(SQL[job]).fetchall()
    names = [c[0] for c in con.description]
    df = JOBS[job](spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == names
    e = [tuple(_norm(x) for x in r) for r in expected]
    g = [tuple(_norm(x) for x in r) for r in got]
    if job in ORDERED:
        assert g == e
    else:
        assert sorted(g, key=_key) == sorted(e, key=_key)
