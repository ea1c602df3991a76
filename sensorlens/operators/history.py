"""One history per sensor unit from readings that arrived in several ways."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.schema import LINE_KEY, SENSORS

UNIT_HOUR = ("unit_id", "ts")


def merge_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One reading per unit and time over all sources: the one received last.

    Each source, given by name, has source_file, line_no, station_id, unit_id, received_at, ts and
    the sensors; an absent sensor column counts as missing values. Of readings received at the same
    time, the greater source_file wins, then the greater line_no. The reading is taken whole, missing
    values included. n_readings counts all that share unit and time. Rows without station, unit or
    time are left out.

    One shuffle on unit and time; repeated readings collapse before it.
    """
    wanted = ("received_at", *LINE_KEY, "source", "station_id", *SENSORS)
    named = []
    for name, readings in sources.items():
        absent = {s: F.lit(None).cast("double") for s in SENSORS if s not in readings.columns}
        named.append(readings.withColumns({"source": F.lit(name), **absent}).select(*UNIT_HOUR, *wanted))
    rows = reduce(DataFrame.unionByName, named).dropna(subset=["station_id", *UNIT_HOUR])
    # the greatest row as a whole, so the result depends on no order of reading
    latest = rows.groupBy(*UNIT_HOUR).agg(F.max(F.struct(*wanted)).alias("latest"), F.count("*").alias("n_readings"))
    kept = [F.col(f"latest.{c}") for c in ("station_id", "source", *LINE_KEY)]
    return latest.select(*UNIT_HOUR, *kept, "n_readings", *[F.col(f"latest.{s}") for s in SENSORS])
