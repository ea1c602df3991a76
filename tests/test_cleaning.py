"""Parsing and cleaning of landed lines, on small hand-made lines including dirty ones.

All lines, file names and readings here are made up for the tests.
"""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from sensorlens.functions.parsing import date_is_valid, landed_timestamp, sensor_number, time_is_valid
from sensorlens.operators import cleaning
from sensorlens.plans import common
from sensorlens.schema import LANDED_SCHEMA


def landed_row(file, line, received, date, time, co="1,0", c6h6="5,0", nox="100", no2="80", t="10,0", rh="50,0", ah="0,60", station=1, unit=11):
    cells = {
        "co_gt": co, "pt08_s1_co": "800", "nmhc_gt": "-200", "c6h6_gt": c6h6, "pt08_s2_nmhc": "900",
        "nox_gt": nox, "pt08_s3_nox": "700", "no2_gt": no2, "pt08_s4_no2": "1000", "pt08_s5_o3": "900",
        "t": t, "rh": rh, "ah": ah,
    }
    row = {"source_file": file, "line_no": line, "station_id": station, "unit_id": unit, "received_at": received,
           "date_text": date, "time_text": time, "_c15": None, "_c16": None, **cells}
    return tuple(row[f.name] for f in LANDED_SCHEMA.fields)


def empty_row(file, line, received):
    return (file, line, 1, 11, received) + (None,) * (len(LANDED_SCHEMA.fields) - 5)


T0 = dt.datetime(2004, 4, 1, 12, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_numbers_sentinels_and_junk(spark):
    cells = ["2,5", "2.5", " -1,5 ", "-200", "-200,0", "-35", "", None, "NaN", "err", "1,2,3", "+4", "7"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(sensor_number("c")).collect()]
    assert got == [2.5, 2.5, -1.5, None, None, -35.0, None, None, None, None, None, None, 7.0]


def test_dates_and_times(spark):
    cases = [
        ("10/03/2004", "18.00.00", dt.datetime(2004, 3, 10, 18)),
        ("1/4/2004", "08:00:00", dt.datetime(2004, 4, 1, 8)),
        (" 28/03/2004 ", "2.00.00", dt.datetime(2004, 3, 28, 2)),
        ("31/02/2004", "10.00.00", None),
        ("11/03/2004", "junk", None),
        ("2004-03-11", "10:00:00", None),
        ("11/03/2004", "24.00.00", None),
        ("11/03/2004", "10.60.00", None),
        ("11/03/2004", "10.00.60", None),
        ("11/03/2004", "10.00", None),
        ("##/##/####", "10:00:00", None),
        (None, "10:00:00", None),
        ("29/02/2004", "23:59:59", dt.datetime(2004, 2, 29, 23, 59, 59)),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t string")
    got = [r[0] for r in df.select(landed_timestamp("d", "t")).collect()]
    assert got == [e for _, _, e in cases]
    flags = df.select(date_is_valid("d"), time_is_valid("t")).collect()
    assert [tuple(r) for r in flags][3] == (False, True)
    assert [tuple(r) for r in flags][4] == (True, False)


def test_current_delivery_wins_and_copies_collapse(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        landed_row("a.csv", 2, T0, "01/04/2004", "10.00.00", co="1,0"),
        landed_row("a.csv", 2, T0, "01/04/2004", "10.00.00", co="1,0"),
        landed_row("a.csv", 2, later, "01/04/2004", "10.00.00", co="1,5"),
        landed_row("a.csv", 3, T0, "01/04/2004", "11.00.00"),
    ]
    out = cleaning.dedupe_deliveries(lines(spark, rows)).orderBy("line_no").collect()
    assert [(r["line_no"], r["co_gt"], r["n_deliveries"]) for r in out] == [(2, "1,5", 2), (3, "1,0", 1)]
    clean = cleaning.clean_readings(lines(spark, rows)).orderBy("line_no").collect()
    assert [r["co"] for r in clean] == [1.5, 1.0]


def test_clean_readings_rules(spark):
    rows = [
        landed_row("f.csv", 2, T0, "10/03/2004", "18.00.00", co="2,5"),
        landed_row("f.csv", 3, T0, "1/4/2004", "08:00:00", co="-200,0", nox="-200", t="-1,5"),
        landed_row("f.csv", 4, T0, "28/03/2004", "02.00.00", co="-200", c6h6="-200", nox="-200", no2="-200", t="-200", rh="-200", ah="-200"),
        landed_row("f.csv", 5, T0, "31/02/2004", "10.00.00"),
        landed_row("f.csv", 6, T0, "11/03/2004", "junk"),
        empty_row("f.csv", 7, T0),
    ]
    out = {r["line_no"]: r for r in cleaning.clean_readings(lines(spark, rows)).collect()}
    assert sorted(out) == [2, 3, 4]
    assert out[2]["ts"] == dt.datetime(2004, 3, 10, 18) and out[2]["co"] == 2.5
    assert (out[2]["hour"], out[2]["dayofweek"], out[2]["month"]) == (18, 2, 3)
    assert out[3]["co"] is None and out[3]["nox"] is None and out[3]["t"] == -1.5
    assert out[4]["hour"] == 2 and all(out[4][s] is None for s in ("co", "c6h6", "nox", "no2", "t", "rh", "ah"))
    reasons = {r["line_no"]: r["reason"] for r in cleaning.quarantine_lines(cleaning.current_lines(lines(spark, rows))).collect()}
    assert reasons == {5: "bad date", 6: "bad time", 7: "empty line"}


def test_empty_lines_keep_sentinel_lines(spark):
    rows = [
        landed_row("e.csv", 2, T0, None, None, co=None, c6h6="  ", nox=None, no2=None, t=None, rh=None, ah=None),
        landed_row("e.csv", 3, T0, "01/04/2004", "10.00.00", co="-200", c6h6="-200", nox="-200", no2="-200", t="-200", rh="-200", ah="-200"),
    ]
    kept = cleaning.drop_empty_lines(cleaning.select_whitelisted(lines(spark, rows)))
    assert [r["line_no"] for r in kept.collect()] == [3]


def test_select_present_skips_absent_columns(spark):
    df = spark.createDataFrame([("a", 1, "x", "y", "z")], "source_file string, line_no int, time_text string, co_gt string, extra string")
    assert cleaning.select_whitelisted(df).columns == ["source_file", "line_no", "time_text", "co_gt"]


def test_compact_types(spark):
    df = spark.createDataFrame([(0.7, 18)], "co double, hour int")
    out = cleaning.compact_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["float", "tinyint"]


def test_parse_stays_in_generated_code(spark):
    rows = [landed_row("f.csv", 2, T0, "10/03/2004", "18.00.00")]
    plan = cleaning.clean_readings(lines(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_timestamp_matches_each_pattern_once_or_twice(spark, capsys):
    lines = spark.createDataFrame([("1/3/2004", "9.05.00"), ("01/03/2004\n", "09:05:00"), ("31/02/2004", "9.05.00")], "d string, t string")
    stamps = lines.select(landed_timestamp("d", "t").alias("ts"))
    assert [r["ts"] for r in stamps.collect()] == [dt.datetime(2004, 3, 1, 9, 5)] * 2 + [None]
    stamps.explain()
    plan = capsys.readouterr().out.lower()
    assert plan.count("rlike") + plan.count("regexp") + plan.count("split(") <= 4


def test_lines_are_parsed_once_for_the_stored_readings(spark, scratch, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)
    parse = cleaning.clean_readings

    def counted(landed):
        def count(batches):
            for batch in batches:
                parsed.add(len(batch))
                yield batch

        readings = parse(landed)
        return readings.mapInPandas(count, readings.schema)

    monkeypatch.setattr(common, "clean_readings", counted)
    rows = [landed_row("a.csv", i, T0, "01/04/2004", f"{i % 24}.00.00") for i in range(2, 50)]
    spark.createDataFrame(rows, LANDED_SCHEMA).write.parquet(f"{scratch}/raw_readings.parquet")
    assert common.clean(spark, str(scratch)).count() == len(rows)
    assert parsed.value == len(rows)


def test_written_readings_are_worked_out_once_and_lie_in_time_order(spark, scratch, monkeypatch):
    days = [f"{d}/3/2004" for d in range(1, 29)]
    rows = [("a.csv", n, 1, 1, dt.datetime(2004, 5, 1), days[n % 28], f"{n % 24}.00.00", "1,5") for n in range(300)]
    schema = "source_file string, line_no int, station_id long, unit_id long, received_at timestamp_ntz, date_text string, time_text string, co_gt string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/raw_readings.parquet")
    monkeypatch.setattr(common, "LEAST_ROWS", 50)
    table = common.clean(spark, str(scratch))
    files = table.groupBy(F.input_file_name().alias("file")).agg(F.min("ts").alias("a"), F.max("ts").alias("b"), F.count("*").alias("n"))
    spans = sorted((r.a, r.b, r.n) for r in files.collect())
    assert sum(n for *_, n in spans) == 300 and len(spans) > 2
    assert all(before[1] < after[0] for before, after in zip(spans, spans[1:]))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        common._fresh(spark, str(scratch)).explain()
    assert "rangepartitioning" not in out.getvalue()
