"""Physical-plan properties the library relies on at scale."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from sensorlens.jobs import JOBS
from sensorlens.operators import cleaning, detector, estimation, gaps, ranges, stations
from sensorlens.plans import common
from sensorlens.plans.common import landed, stored_model
from sensorlens.schema import SENSORS


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def nodes(p: str, name: str) -> int:
    """How many operators called `name` the formatted plan lists in its details."""
    return len(re.findall(rf"^\(\d+\) {name}\b", p, re.M))


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_cleaning_has_one_shuffle_and_reads_only_needed_columns(spark, small):
    p = plan(cleaning.clean_readings(landed(spark, small)))
    assert nodes(p, "Exchange") == 1
    assert "pt08_s1_co" not in p.split("ReadSchema:")[1].splitlines()[0]


def test_delivery_jobs_shuffle_once_per_level(spark, small):
    for job, shuffles in (("dedupe_deliveries", 1), ("late_arrival_report", 2), ("delivery_quality_report", 2)):
        p = plan(JOBS[job](spark, small))
        assert (nodes(p, "Exchange"), nodes(p, "Expand")) == (shuffles, 0)


def test_scoring_adds_no_shuffle_and_one_python_evaluation(spark, small):
    clean = JOBS["clean_readings"](spark, small)
    p = plan(detector.detect_anomalies(clean, stored_model(spark, small)))
    assert nodes(p, "Exchange") == 0
    assert nodes(p, "ArrowEvalPython") == 1


def test_period_filter_reaches_the_scan(spark, small):
    p = plan(JOBS["filter_period"](spark, small))
    pushed = p.split("PushedFilters:")[1].splitlines()[0]
    assert "GreaterThanOrEqual(ts" in pushed and "LessThan(ts" in pushed


def test_top_n_avoids_a_full_sort(spark, small):
    p = plan(JOBS["top_anomalies"](spark, small))
    assert "TakeOrderedAndProject" in p


def test_reports_aggregate_before_the_shuffle(spark, small):
    p = plan(JOBS["anomalies_by_station"](spark, small))
    assert "partial_count" in p


def test_clean_table_is_written_once_and_laid_out_by_time(spark, small):
    table = JOBS["clean_readings"](spark, small)
    again = JOBS["clean_readings"](spark.newSession(), small)
    assert sorted(again.inputFiles()) == sorted(table.inputFiles())
    files = table.groupBy(F.input_file_name().alias("file")).agg(F.min("ts").alias("a"), F.max("ts").alias("b"))
    spans = sorted((r.a, r.b) for r in files.collect())
    assert all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))


def hourly(spark, values, start="2004-07-01 00:00:00"):
    """Readings made up for a test: hour by hour, a carbon monoxide value or None for each (station, unit)."""
    begin = dt.datetime.fromisoformat(start)
    rows = [
        (f"s{station}-u{unit}", i, station, unit, begin + dt.timedelta(hours=i), value)
        for (station, unit), series in values.items()
        for i, value in enumerate(series)
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no int, station_id long, unit_id long, ts timestamp_ntz, co double")
    return cleaning.add_calendar(df.withColumns({s: F.lit(None).cast("double") for s in SENSORS if s != "co"}))


def test_gaps_are_filled_with_one_move_of_the_readings(spark):
    # the values lie on both sides of the start of a period that is filled together
    edge = dt.datetime(1970, 1, 1) + dt.timedelta(hours=420 * gaps.PERIOD_HOURS)
    start = str(edge - dt.timedelta(hours=4))
    readings = hourly(spark, {(1, 1): [5.0, None, None, None, None, None, None, 8.0], (2, 2): [None] * 8}, start)
    filled = gaps.fill_from_station(readings)
    assert (nodes(p := plan(filled), "Exchange"), nodes(p, "Window")) == (1, 0)
    rows = sorted((r["station_id"], r["line_no"], r["co"], r["n_filled"]) for r in filled.where("station_id = 1").collect())
    assert rows == [(1, i, v, int(0 < i < 7)) for i, v in enumerate([5.0, 5.0, 5.0, 5.0, 8.0, 8.0, 8.0, 8.0])]
    assert [r["n_filled"] for r in filled.where("station_id = 2").collect()] == [0] * 8


def test_unit_ranges_move_each_reading_once(spark):
    series = [float(i % 24) for i in range(24 * 5)]
    series[30] = 90.0
    ranges_ = ranges.unit_normal_ranges(hourly(spark, {(1, 1): series, (1, 2): [None, 3.0]}))
    assert (nodes(p := plan(ranges_), "Exchange"), nodes(p, "Generate")) == (1, 0)
    got = {(r["unit_id"], r["hour"]): r for r in ranges_.collect()}
    assert set(got) == {(1, h) for h in range(24)} | {(2, 1)}
    assert (got[1, 6]["n_values"], got[1, 6]["expected"], got[1, 6]["n_own"], got[1, 6]["n_outside"]) == (15, 6.0, 5, 1)
    assert got[1, 6]["high"] == 6.0 + 3 * 1.4826
    assert (got[2, 1]["expected"], got[2, 1]["low"], got[2, 1]["n_values"]) == (3.0, 3.0, 1)


def test_unit_drift_moves_each_reading_once(spark):
    readings = hourly(spark, {(1, 1): [1.0, 1.0], (1, 2): [2.0, None], (1, 3): [6.0, 2.0], (2, 4): [7.0, 7.0]})
    drift = stations.colocated_unit_drift(readings)
    assert (nodes(p := plan(drift), "Exchange"), nodes(p, "Window")) == (1, 0)
    got = {r["unit_id"]: (r["n_hours"], r["mean_diff"], r["mean_abs_diff"]) for r in drift.collect()}
    assert got == {1: (2, -2.0, 2.0), 2: (1, -1.5, 1.5), 3: (2, 2.75, 2.75)}


def test_station_ranges_take_all_sensors_of_a_reading_together(spark):
    found = stations.approx_station_ranges(hourly(spark, {(1, 1): [1.0, 2.0, 3.0, 4.0, 50.0], (2, 2): [2.0, None]}))
    assert nodes(plan(found), "Expand") == 0
    got = {r["station_id"]: (r["variable"], r["n"], r["median"], r["n_outliers"]) for r in found.collect()}
    assert got == {1: ("co", 5, 3.0, 1), 2: ("co", 1, 2.0, 0), None: ("co", 6, 2.0, 1)}


def test_deliveries_are_sorted_once_for_the_stored_readings(spark, small):
    p = plan(common._fresh(spark, small))
    assert (nodes(p, "SortAggregate"), nodes(p, "Sort"), nodes(p, "Exchange")) == (2, 2, 2)  # the other sort is by time


def test_deliveries_meet_before_they_are_sorted(spark, small):
    lines = cleaning.by_line(landed(spark, small))
    for latest in (cleaning.current_lines(lines), cleaning.clean_readings(lines)):
        p = plan(latest)
        steps = re.findall(r"^\(\d+\) (\w+)", p, re.M)  # in the order in which they run
        assert steps.count("Exchange") == 1
        assert not [step for step in steps[: steps.index("Exchange")] if "Sort" in step or "Aggregate" in step]


def test_lines_are_cleaned_once_for_the_hydrocarbon_estimate(spark, small, monkeypatch):
    taken = []

    def estimate(readings, *args):
        taken.append(readings)
        raise InterruptedError

    monkeypatch.setattr(estimation, "estimate_sensor", estimate)
    with pytest.raises(InterruptedError):
        JOBS["detect_with_hydrocarbons"](spark, small)
    assert nodes(plan(taken[0]), "Exchange") == 0
