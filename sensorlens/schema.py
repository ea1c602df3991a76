"""Column names, table layouts and fixed values shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# Key of one landed line: the logger file and the line inside it.
LINE_KEY = ("source_file", "line_no")

# The seven sensors kept after cleaning, in model feature order.
SENSORS = ("co", "c6h6", "nox", "no2", "t", "rh", "ah")

# Landed text cell of each kept sensor.
SENSOR_CELLS = {
    "co": "co_gt",
    "c6h6": "c6h6_gt",
    "nox": "nox_gt",
    "no2": "no2_gt",
    "t": "t",
    "rh": "rh",
    "ah": "ah",
}

# Whitelist of landed columns, in output order: date, time and seven sensors.
WHITELIST = ("date_text", "time_text", "co_gt", "c6h6_gt", "nox_gt", "no2_gt", "t", "rh", "ah")

# All thirteen sensor cells of a logger line, in file order.
ALL_SENSOR_CELLS = (
    "co_gt", "pt08_s1_co", "nmhc_gt", "c6h6_gt", "pt08_s2_nmhc", "nox_gt",
    "pt08_s3_nox", "no2_gt", "pt08_s4_no2", "pt08_s5_o3", "t", "rh", "ah",
)

# Value a logger writes for a missing reading.
MISSING_SENTINEL = -200.0

# Month abbreviations shown by the monthly report, January to December.
MONTH_NAMES = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Class labels of scored readings.
NORMAL = "normal"
ANOMALOUS = "anomalous"

# Landed logger lines: every cell is text exactly as the logger wrote it.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("time_text", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in ALL_SENSOR_CELLS]
    + [T.StructField("_c15", T.StringType()), T.StructField("_c16", T.StringType())]
)

LANDED_COLUMNS = tuple(f.name for f in LANDED_SCHEMA.fields)

# Clean readings: one typed row per current landed line with a valid timestamp.
CLEAN_COLUMNS = (
    "source_file", "line_no", "station_id", "unit_id", "ts",
    *SENSORS, "hour", "dayofweek", "month",
)

# Columns added by scoring.
SCORE_COLUMNS = ("is_anomaly", "label", "anomaly_score", "pca_1", "pca_2")
SCORED_COLUMNS = CLEAN_COLUMNS + SCORE_COLUMNS

# Header names of the uploaded workbooks, mapped to sensor names.
WORKBOOK_HEADERS = {
    "Date": "date",
    "Time": "time",
    "CO(GT)": "co",
    "C6H6(GT)": "c6h6",
    "NOx(GT)": "nox",
    "NO2(GT)": "no2",
    "T": "t",
    "RH": "rh",
    "AH": "ah",
}

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
    + [T.StructField(s, T.DoubleType()) for s in SENSORS]
    + [
        T.StructField("hour", T.IntegerType()),
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)
