"""Delimited logger files read as landed lines, then cleaned (made-up readings for the test)."""

import datetime as dt

from sensorlens.operators.cleaning import clean_readings
from sensorlens.sources.logger_csv import logger_lines, logger_quarantine, read_logger_csv

SAMPLE = """Date;Time;CO(GT);PT08.S1(CO);C6H6(GT);NOx(GT);NO2(GT);T;RH;AH;;
10/03/2004;18.00.00;2,5;1000;12,0;160;110;13,5;49,0;0,75;;
1/4/2004;08:00:00;-200,0;900;9,5;-200;90;-1,5;47,5;0,70;;
28/03/2004;02.00.00;-200;-200;-200;-200;-200;-200;-200;-200;;
31/02/2004;10.00.00;1,0;800;5,0;100;80;10,0;50,0;0,60;;
11/03/2004;junk;1,0;800;5,0;100;80;10,0;50,0;0,60;;
;;;;;;;;;;;
"""


def test_read_and_clean(spark, scratch):
    folder = scratch / "landing" / "st42" / "unit-7"
    folder.mkdir(parents=True)
    (folder / "2004-03-10.csv").write_text(SAMPLE, encoding="utf-8")
    landed = read_logger_csv(spark, str(scratch / "landing"))
    rows = {r["line_no"]: r for r in landed.collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]
    first = rows[2]
    assert first["source_file"] == "st42/unit-7/2004-03-10.csv"
    assert (first["station_id"], first["unit_id"]) == (42, 7)
    assert (first["date_text"], first["time_text"], first["co_gt"], first["nmhc_gt"], first["_c15"]) == ("10/03/2004", "18.00.00", "2,5", None, None)
    clean = {r["line_no"]: r for r in clean_readings(landed).collect()}
    assert sorted(clean) == [2, 3, 4]
    assert clean[2]["ts"] == dt.datetime(2004, 3, 10, 18) and clean[2]["co"] == 2.5 and clean[2]["ah"] == 0.75
    assert clean[3]["co"] is None and clean[3]["nox"] is None and clean[3]["t"] == -1.5


def test_lines_and_quarantine(spark):
    """Made-up files: columns in another order, quotes, blank lines, a byte-order mark and missing headers."""
    stamp = dt.datetime(2004, 5, 1, 12)
    files = spark.createDataFrame(
        [
            ("in/st5/unit-9/a.csv", stamp, '\ufeffTime;;Date;T;;\r\n1.00.00;x;"2/3/2004"; 4 ;;z\r\n\r\n;;;;;\r\n"a;b";"c""d'.encode()),
            ("in/st5/unit-9/b.csv", stamp, b"1/1/2004;1.00.00;3\n"),
            ("in/st5/unit-9/c.csv", stamp, b""),
            ("in/st5/unit-9/d.csv", stamp, None),
        ],
        "path string, modification_time timestamp_ntz, content binary",
    )
    got = logger_lines(files).select("line_no", "station_id", "unit_id", "received_at", "date_text", "time_text", "t", "_c15", "_c16")
    key = (5, 9, stamp)
    assert sorted(map(tuple, got.collect())) == [
        (2, *key, "2/3/2004", "1.00.00", " 4 ", "x", None),
        (4, *key, None, None, None, None, None),
        (5, *key, None, "a;b", None, '"c""d', None),
    ]
    assert sorted(r["path"][-5:] for r in logger_quarantine(files).collect()) == ["b.csv", "c.csv", "d.csv"]
