"""Inputs that could lose readings: lines received late in a day, damaged workbooks, stations without values."""

import datetime as dt

import pytest
from sensorlens.operators.episodes import anomaly_episodes
from sensorlens.schema import LANDED_SCHEMA
from sensorlens.sources.workbooks import decode_workbooks, workbook_quarantine
from sensorlens.streaming.alerts import start_alert_stream


def landed_line(number, hour):
    row = dict.fromkeys(LANDED_SCHEMA.fieldNames())
    row |= {"source_file": "a.csv", "line_no": number, "station_id": 1, "unit_id": 1, "co_gt": "1,5"}
    row |= {"received_at": dt.datetime(2004, 5, 1, hour), "date_text": "01/05/2004", "time_text": f"{hour}.00.00"}
    return tuple(row[c] for c in LANDED_SCHEMA.fieldNames())


def test_any_unreadable_workbook_is_quarantined(spark):
    # made-up bytes: no package at all, and a package whose end record points nowhere
    files = [("a.xlsx", b"not a workbook"), ("b.xlsx", b"PK\x05\x06" + b"\x01" * 18), ("c.xlsx", None)]
    decoded = decode_workbooks(spark.createDataFrame(files, "path string, content binary"))
    assert sorted(r.path for r in workbook_quarantine(decoded).collect()) == ["a.xlsx", "b.xlsx", "c.xlsx"]


def test_half_hours_are_separate_episodes(spark):
    times = [(18, 0), (18, 30), (19, 0), (20, 0)]
    rows = [(7, 1, dt.datetime(2004, 5, 1, h, m), 1, 0.1) for h, m in times]
    scored = spark.createDataFrame(rows, "unit_id long, station_id long, ts timestamp_ntz, is_anomaly int, anomaly_score double")
    found = sorted((r.start_ts.hour, r.start_ts.minute, r.n_hours) for r in anomaly_episodes(scored).collect())
    assert found == [(18, 0, 1), (18, 30, 1), (19, 0, 2)]
