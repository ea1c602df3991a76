"""One history per unit from landed lines, logger files and workbooks."""

import datetime as dt
import itertools

import pytest

from sensorlens.jobs import JOBS
from sensorlens.operators.history import merge_sources
from sensorlens.schema import SENSORS

SCHEMA = "source_file string, line_no int, station_id long, unit_id long, received_at timestamp_ntz, ts timestamp_ntz, co double"
HOUR, DAY = dt.datetime(2004, 5, 1, 10), dt.datetime(2004, 5, 2)


def test_latest_reading_wins_whatever_the_order_of_sources(spark):
    # made-up readings: later delivery, ties by file and line, missing ids, repeated rows
    later = DAY + dt.timedelta(days=1)
    landed = [("a", 2, 1, 10, DAY, HOUR, 1.0), ("a", 3, 1, 11, DAY, HOUR, 2.0), ("a", 4, 1, 11, DAY, HOUR, 3.0), ("a", 5, 1, None, DAY, HOUR, 4.0)]
    logger = [("b", 2, 1, 10, later, HOUR, None), ("é", 2, 1, 11, DAY, HOUR, 5.0), ("b", 9, None, 10, later, HOUR, 6.0)]
    workbook = [("z", 2, 1, 11, DAY, HOUR, 7.0), ("z", 3, 1, 12, None, HOUR, 8.0), ("z", 3, 1, 12, None, HOUR, 8.0), ("z", 4, 1, 12, DAY, None, 9.0)]
    frames = {n: spark.createDataFrame(r, SCHEMA) for n, r in (("landed", landed), ("logger", logger), ("workbook", workbook))}
    for order in itertools.permutations(frames):
        rows = merge_sources({name: frames[name] for name in order}).collect()
        found = {r.unit_id: (r.source, r.source_file, r.line_no, r.n_readings, r.co, r.t) for r in rows}
        assert found == {
            10: ("logger", "b", 2, 2, None, None),
            11: ("logger", "é", 2, 4, 5.0, None),
            12: ("workbook", "z", 3, 2, 8.0, None),
        }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_holds_every_unit_and_hour_once(spark, data_root, folder):
    data_dir = str(data_root / folder)
    history = JOBS["network_history"](spark, data_dir).collect()
    found = {(r.unit_id, r.ts): r for r in history}
    assert len(found) == len(history) and {r.source for r in history} == {"landed", "logger", "workbook"}
    scored = {(r.source_file, r.line_no): r for r in JOBS["score_readings"](spark, data_dir).collect()}
    complete = {k: r for k, r in scored.items() if r.unit_id is not None and r.station_id is not None}
    assert {(r.unit_id, r.ts) for r in complete.values()} <= found.keys()
    for r in history:
        if r.source == "landed":
            same = complete[r.source_file, r.line_no]
            assert [r[c] for c in (*SENSORS, "is_anomaly")] == [same[c] for c in (*SENSORS, "is_anomaly")]
            assert r.anomaly_score == pytest.approx(same.anomaly_score)
