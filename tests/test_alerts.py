"""Live alerts against a plain walk through each unit's hours."""

import dataclasses
import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.operators.cleaning import readings_from_lines
from sensorlens.operators.detector import detect_anomalies
from sensorlens.plans.common import landed, stored_model
from sensorlens.streaming import alerts
from sensorlens.streaming.daily_counts import first_deliveries

DAY = dt.timedelta(hours=24)


def plain_alerts(readings):
    """[opened, last flagged, number flagged, largest score] per alert, from (time, flagged, score)."""
    times = {}
    for time, flagged, score in readings:
        known = times.get(time, (False, score))
        times[time] = (known[0] or flagged, max(known[1], score))
    found, current, row = [], None, []
    for time, (flagged, score) in sorted(times.items()):
        row = [*row, (time, score)][-3:] if flagged else []
        if current and time - current[1] > DAY:
            current = None
        if flagged and current:
            current[1:] = time, current[2] + 1, max(current[3], score)
        elif len(row) == 3 and time - row[0][0] < DAY:
            current = [time, time, 3, max(s for _, s in row)]
            found.append(current)
    return [tuple(a) for a in found]


def made_up_lines(rng, n, step):
    """Lines of one unit with many flagged hours; some hours are missing, some measured twice."""
    hours = np.cumsum(rng.choice([0, 1, 1, 1, 1, 2, 9, 24, 30], n)) * step
    lines = np.zeros(n, alerts.LINE)
    lines["line"], lines["ts"], lines["received"] = np.arange(n), hours, hours + rng.integers(0, 40, n) * step
    lines["counted"], lines["flagged"], lines["score"] = rng.random(n) < 0.95, rng.random(n) < 0.6, rng.random(n)
    return lines


def as_rows(lines):
    epoch = dt.datetime(1970, 1, 1)
    return [(epoch + dt.timedelta(microseconds=int(x["ts"])), bool(x["flagged"]), float(x["score"])) for x in lines if x["counted"]]


def as_alerts(found):
    epoch = dt.datetime(1970, 1, 1)
    times = [[epoch + dt.timedelta(microseconds=int(a[c])) for c in ("opened", "last")] for a in found]
    return [(*t, int(a["n_flagged"]), float(a["max_score"])) for t, a in zip(times, found)]


def test_alerts_of_one_unit():
    rng = np.random.default_rng(8)
    for n in (0, 1, 2, 3, *range(4, 90, 5)):
        lines = made_up_lines(rng, n, alerts.DAY // 24)
        assert as_alerts(alerts.find_alerts(lines)) == plain_alerts(as_rows(lines))


def test_settled_alerts_do_not_depend_on_later_lines():
    rng = np.random.default_rng(9)
    for _ in range(60):
        lines = made_up_lines(rng, 80, alerts.DAY // 24)
        until = alerts.settled_until(lines, keep=3 * alerts.DAY)
        early = lines["ts"] < until
        parts = [*alerts.find_alerts(lines[early]), *alerts.find_alerts(lines[~early])]
        assert as_alerts(parts) == as_alerts(alerts.find_alerts(lines))


@pytest.mark.parametrize("folder,in_order,keep", [("sf0.001", False, alerts.KEEP), ("odd", True, dt.timedelta(days=9))])
def test_restarted_stream_equals_one_pass_over_all_lines(spark, data_root, scratch, folder, in_order, keep):
    data_dir = str(data_root / folder)
    model = stored_model(spark, data_dir)
    model = dataclasses.replace(model, threshold=model.threshold - 0.12)  # so that the small table has many alerts
    lines = landed(spark, data_dir)
    part = F.pmod(F.hash("source_file", "line_no", "received_at"), F.lit(3))  # each file has lines of all months
    if in_order:
        part = F.when(F.col("received_at") < "2004-06-15", 0).when(F.col("received_at") < "2004-11-05", 1).otherwise(2)
    for run in ((0,), (1, 2)):
        for i in run:
            lines.where(part == i).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        query = alerts.start_alert_stream(
            spark, f"{scratch}/landing", model, f"{scratch}/sink", f"{scratch}/checkpoint", keep=keep, files_per_batch=1, compact_every=2
        )
        query.awaitTermination()
        assert query.exception() is None
    found = {}
    for r in alerts.alert_view(spark, str(scratch / "sink")).collect():
        found.setdefault(r.unit_id, []).append(tuple(r)[1:])

    first = first_deliveries(lines)
    received = first.select("source_file", "line_no", "received_at")
    scored = detect_anomalies(readings_from_lines(first), model).join(received, ["source_file", "line_no"])
    units = {}
    for r in scored.collect():
        if r.received_at - r.ts <= dt.timedelta(hours=48):
            units.setdefault(r.unit_id, []).append((r.ts, r.is_anomaly == 1, r.anomaly_score))
    newest = max(t for rows in units.values() for t, _, _ in rows)
    expected = {}
    for unit, rows in units.items():
        own = [(*a, a[1] + DAY if newest > a[1] + DAY else None) for a in plain_alerts(rows)]
        if own:
            expected[unit] = own
    assert {u: sorted(a) for u, a in found.items()} == expected and expected

