"""Workbook decoding: header lookup, serial dates, day-fraction times, sparse and empty rows, bad files."""

import datetime as dt

from sensorlens.sources import workbooks
from tests.workbook_files import sample_rows, xlsx_bytes, zipped


def test_decode_rows():
    rows = workbooks.decode_workbook("u/a.xlsx", xlsx_bytes(sample_rows()))
    got = {r[1]: r for r in rows}
    assert sorted(got) == [2, 3, 5]
    assert got[2][2] == dt.datetime(2004, 3, 10, 18) and got[2][3:10] == (2.5, 12.0, 160.0, 110.0, 13.5, 49.0, 0.75)
    assert got[2][10:] == (18, 2, 3)
    assert got[3][2] == dt.datetime(2004, 3, 10, 19) and got[3][3] is None and got[3][5] == 150.0 and got[3][7] == -1.5
    assert got[5][2] == dt.datetime(2004, 3, 11) and all(v is None for v in got[5][3:10])


def test_decode_files_and_quarantine(spark):
    good = xlsx_bytes(sample_rows())
    files = spark.createDataFrame(
        [("u/a.xlsx", good), ("u/b.zip", zipped("readings.xlsx", good)), ("u/c.xlsx", good[:100]), ("u/d.zip", b"not a zip")],
        "path string, content binary",
    )
    decoded = workbooks.decode_workbooks(files)
    readings = workbooks.workbook_readings(decoded)
    assert sorted((r["path"], r["row_number"]) for r in readings.collect()) == [
        ("u/a.xlsx", 2), ("u/a.xlsx", 3), ("u/a.xlsx", 5), ("u/b.zip", 2), ("u/b.zip", 3), ("u/b.zip", 5),
    ]
    assert sorted(r["path"] for r in workbooks.workbook_quarantine(decoded).collect()) == ["u/c.xlsx", "u/d.zip"]


def test_serial_dates():
    assert workbooks.serial_to_date(1) == dt.date(1900, 1, 1)
    assert workbooks.serial_to_date(59) == dt.date(1900, 2, 28)
    assert workbooks.serial_to_date(60) is None
    assert workbooks.serial_to_date(61) == dt.date(1900, 3, 1)
    assert workbooks.serial_to_date(38056) == dt.date(2004, 3, 10)
