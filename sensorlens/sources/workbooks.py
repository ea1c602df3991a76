"""Uploaded workbooks: bare .xlsx files or .zip archives holding one .xlsx.

Each file is decoded whole inside one task with the standard library (zip
and XML): the first sheet's header row names the columns, dates are day
serial numbers (1900 system) and times are fractions of a day.  Files that
cannot be opened produce no readings and go to a quarantine list.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.schema import MISSING_SENTINEL, SENSORS, WORKBOOK_HEADERS, WORKBOOK_SCHEMA

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
_TIME_TEXT = re.compile(r"^([0-9]{1,2})([.:])([0-9]{2})\2([0-9]{2})$")

DECODED_SCHEMA = T.StructType(list(WORKBOOK_SCHEMA.fields) + [T.StructField("error", T.StringType())])


class WorkbookError(ValueError):
    """The file is not a readable workbook."""


def _column_name(place: int) -> str:
    """Letters of a column, from its place counted from 0."""
    name = ""
    place += 1
    while place:
        place, letter = divmod(place - 1, 26)
        name = chr(ord("A") + letter) + name
    return name


def open_workbook(path: str, content: bytes) -> zipfile.ZipFile:
    """The .xlsx package of a file: the file itself, or the .xlsx member of a .zip."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError) as e:
        raise WorkbookError(f"not a zip package: {e}") from e
    names = z.namelist()
    if "xl/workbook.xml" in names:
        return z
    inner = [n for n in names if n.lower().endswith(".xlsx")]
    if not inner:
        raise WorkbookError("archive holds no .xlsx member")
    try:
        return zipfile.ZipFile(io.BytesIO(z.read(inner[0])))
    except (zipfile.BadZipFile, OSError, ValueError) as e:
        raise WorkbookError(f"member {inner[0]} is not a workbook: {e}") from e


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise WorkbookError("workbook has no sheet")
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target", "")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise WorkbookError("first sheet has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst.findall("m:si", _NS)]


def _cell_value(c: ET.Element, strings: list[str]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    if kind == "b":
        return float(v.text)
    try:
        return float(v.text)
    except ValueError:
        return v.text


def serial_to_date(serial: float) -> dt.date | None:
    """Day serial number of the 1900 date system (day 1 is 1900-01-01; day 60 does not exist)."""
    day = int(serial // 1)
    if day < 1 or day == 60:
        return None
    base = dt.date(1899, 12, 31) if day < 60 else dt.date(1899, 12, 30)
    try:
        return base + dt.timedelta(days=day)
    except OverflowError:
        return None


def _time_seconds(value) -> int | None:
    if isinstance(value, float):
        if not 0.0 <= value < 1.0:
            return None
        secs = int(round(value * 86400.0))
        return secs if secs < 86400 else None
    if isinstance(value, str):
        m = _TIME_TEXT.match(value.strip())
        if not m:
            return None
        h, mi, s = int(m.group(1)), int(m.group(3)), int(m.group(4))
        return h * 3600 + mi * 60 + s if h <= 23 and mi <= 59 and s <= 59 else None
    return None


def _sensor(value) -> float | None:
    if isinstance(value, str):
        text = value.strip().replace(",", ".")
        try:
            value = float(text)
        except ValueError:
            return None
    if value is None or value != value or value == MISSING_SENTINEL:
        return None
    return float(value)


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    """Readings of a workbook's first sheet: (path, row_number, ts, seven sensors, hour, dayofweek, month)."""
    z = open_workbook(path, content)
    try:
        strings = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    except (KeyError, ET.ParseError, zipfile.BadZipFile, OSError, IndexError, ValueError) as e:
        raise WorkbookError(f"unreadable workbook part: {e}") from e
    rows = sheet.findall("m:sheetData/m:row", _NS)
    columns: dict[str, str] = {}
    out = []
    for i, row in enumerate(rows):
        number = int(row.get("r") or i + 1)
        cells: dict[str, object] = {}
        for place, c in enumerate(row.findall("m:c", _NS)):
            m = _CELL_REF.match(c.get("r", ""))
            column = m.group(1) if m else _column_name(place)
            value = _cell_value(c, strings)
            if value is not None and not (isinstance(value, str) and value.strip() == ""):
                cells[column] = value
        if number == 1:
            columns = {col: WORKBOOK_HEADERS[str(v).strip()] for col, v in cells.items() if str(v).strip() in WORKBOOK_HEADERS}
            continue
        if not cells:
            continue
        named = {columns[col]: v for col, v in cells.items() if col in columns}
        date_v = named.get("date")
        day = serial_to_date(date_v) if isinstance(date_v, float) else None
        secs = _time_seconds(named.get("time"))
        if day is None or secs is None:
            continue
        ts = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=secs)
        sensors = [_sensor(named.get(s)) for s in SENSORS]
        out.append((path, number, ts, *sensors, ts.hour, ts.weekday(), ts.month))
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in DECODED_SCHEMA.fields]
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                out.extend(r + (None,) for r in decode_workbook(path, bytes(content)))
            except Exception as e:  # damaged files fail in many ways; each one is quarantined and the others load
                out.append((path,) + (None,) * (len(cols) - 2) + (str(e) or type(e).__name__,))
        frame = pd.DataFrame(out, columns=cols)
        for c in ("row_number", "hour", "dayofweek", "month"):
            frame[c] = frame[c].astype("Int32")
        yield frame


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode a binary-file listing (path, content, ...) into readings plus one error row per bad file.

    Files are spread one per task and never split.
    Rows with a null `error` are readings; the others name a quarantined file.
    """
    n = files.select("path").count()
    spread = files.select("path", "content").repartitionByRange(max(1, n), "path")
    return spread.mapInPandas(_decode_batches, DECODED_SCHEMA)


def workbook_readings(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).drop("error")


def workbook_quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
