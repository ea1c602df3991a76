"""Delimited logger files (semicolon-separated, decimal commas) as landed lines.

Spark's CSV reader does not report line numbers, and a line's number is half of its key.
So files come as a binary-file listing, and built-in expressions split their text into
numbered lines and the lines into cells.  Cells stay text exactly as written; the header
names the columns in any order, and the first two unnamed ones become `_c15` and `_c16`.
A file whose first line does not name both date and time is quarantined.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.schema import LANDED_COLUMNS

# Logger header names and the landed column each one fills.
LOGGER_HEADERS = {
    "Date": "date_text",
    "Time": "time_text",
    "CO(GT)": "co_gt",
    "PT08.S1(CO)": "pt08_s1_co",
    "NMHC(GT)": "nmhc_gt",
    "C6H6(GT)": "c6h6_gt",
    "PT08.S2(NMHC)": "pt08_s2_nmhc",
    "NOx(GT)": "nox_gt",
    "PT08.S3(NOx)": "pt08_s3_nox",
    "NO2(GT)": "no2_gt",
    "PT08.S4(NO2)": "pt08_s4_no2",
    "PT08.S5(O3)": "pt08_s5_o3",
    "T": "t",
    "RH": "rh",
    "AH": "ah",
}
UNNAMED = ("_c15", "_c16")

# A separator and the cell after it; separators inside a quoted cell belong to the cell.
_CELL = r'{0}(?:"[^"]*(?:""[^"]*)*"(?={0}|\z)|[^{0}]*)'


def _cells(line: Column, sep: str) -> Column:
    """The cells of a line as an array; a quoted cell is the text between its quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_CELL.format(re.escape(sep))), F.lit(0))

    def unquoted(token: Column) -> Column:
        cell = F.substring(token, 2, 2**31 - 1)
        quoted = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
        return F.when(quoted, F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell)

    return F.transform(found, unquoted)


def _with_header(files: DataFrame, sep: str) -> DataFrame:
    """Each file's lines, and the 0-based cell index of every landed column its header names."""
    raw = F.col("content").cast("string")
    text = F.coalesce(F.try_validate_utf8(raw), F.decode("content", "ISO-8859-1"))
    lines = files.select("path", "modification_time", F.split(F.ltrim(text, F.lit("\ufeff")), "\r?\n").alias("lines"))
    named = lines.withColumn("header", F.transform(_cells(F.col("lines")[0], sep), lambda name: F.trim(name)))
    unnamed = F.filter(F.transform("header", lambda name, i: F.when(name == "", i)), lambda i: i.isNotNull())
    places = [(F.array_position("header", name) - 1).cast("int").alias(c) for name, c in LOGGER_HEADERS.items()]
    places += [F.coalesce(F.get(unnamed, F.lit(k)), F.lit(-1)).alias(c) for k, c in enumerate(UNNAMED)]
    return named.select("path", "modification_time", "lines", F.struct(*places).alias("at"))


def _usable() -> Column:
    return F.coalesce((F.col("at.date_text") >= 0) & (F.col("at.time_text") >= 0), F.lit(False))


def path_id(name: str, path: str = "path") -> Column:
    """station_id or unit_id: the number after `st` or `unit-` at the start of a part of the path."""
    prefix = {"station_id": "st", "unit_id": "unit-"}[name]
    return F.regexp_extract(path, rf"(?:^|/){prefix}([0-9]+)", 1).try_cast("bigint")


def logger_lines(files: DataFrame, sep: str = ";") -> DataFrame:
    """Landed lines of logger files given as path, modification_time and content.

    `line_no` counts from the header, which is 1.  Lines without any character are counted
    but give no row.  Empty and absent cells are null.  Station and unit ids are the numbers
    after `st` and `unit-` at the start of a part of the path.
    """
    usable = _with_header(files, sep).where(_usable())
    lines = usable.select("path", "modification_time", "at", F.posexplode("lines").alias("n", "line"))
    cells = lines.where((F.col("n") > 0) & (F.col("line") != "")).withColumn("cells", _cells(F.col("line"), sep))
    columns = {
        "source_file": F.col("path"),
        "line_no": (F.col("n") + 1).cast("int"),
        "received_at": F.col("modification_time").cast("timestamp_ntz"),
        **{c: path_id(c) for c in ("station_id", "unit_id")},
        **{c: F.nullif(F.get("cells", F.col(f"at.{c}")), F.lit("")) for c in (*LOGGER_HEADERS.values(), *UNNAMED)},
    }
    return cells.select(*[columns[c].alias(c) for c in LANDED_COLUMNS])


def logger_quarantine(files: DataFrame, sep: str = ";") -> DataFrame:
    """Path and reason of each file whose first line does not name date and time."""
    return _with_header(files, sep).where(~_usable()).select("path", F.lit("no usable header").alias("reason"))


def list_logger_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """All logger files below a folder: path relative to it, modification time in UTC, content."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    base = folder.rstrip("/")
    modified = F.expr("timestampadd(MICROSECOND, unix_micros(modificationTime), timestamp_ntz'1970-01-01 00:00:00')")
    inside = F.ltrim(F.substring_index("path", base, -1), F.lit("/"))
    return files.select(inside.alias("path"), modified.alias("modification_time"), "content")


def read_logger_csv(spark: SparkSession, folder: str, sep: str = ";", pattern: str = "*.csv") -> DataFrame:
    """Landed lines of every logger file below a folder."""
    return logger_lines(list_logger_files(spark, folder, pattern), sep)
