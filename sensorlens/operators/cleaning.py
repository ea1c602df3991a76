"""From landed logger lines to clean, typed hourly readings.

The landed table keeps every delivery of every line: exact copies, later
re-deliveries (some with corrected values) and lines that arrive weeks late.
The current state of a line is its delivery with the latest `received_at`.

All steps are built-in expressions; the only shuffle is the one that groups
deliveries of a line, keyed on (source_file, line_no), which is close to
unique, so a station that holds a large share of rows spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.parsing import date_is_valid, is_blank, landed_timestamp, sensor_number, time_is_valid
from sensorlens.schema import ALL_SENSOR_CELLS, CLEAN_COLUMNS, LINE_KEY, SENSOR_CELLS, SENSORS, WHITELIST


def current_lines(
    landed: DataFrame,
    columns: Sequence[str] | None = None,
    with_history: bool = False,
) -> DataFrame:
    """One row per (source_file, line_no): the delivery with the greatest `received_at`.

    Exact copies collapse into one.  `columns` limits the carried columns (all
    landed columns by default), so a job that needs a few cells does not move
    the whole line through the shuffle.  With `with_history` the result also has
    `n_deliveries` (distinct `received_at` values) and `first_received_at`.
    """
    carried = [c for c in (columns or landed.columns) if c not in LINE_KEY and c in landed.columns]
    if "received_at" not in carried:
        carried.append("received_at")
    aggs = [F.max_by(F.struct(*carried), "received_at").alias("_latest")]
    if with_history:
        # a set of few times per line, as counting distinct values would take a second shuffle
        aggs.append(F.size(F.collect_set("received_at")).alias("n_deliveries"))
        aggs.append(F.min("received_at").alias("first_received_at"))
    # Deliveries are sorted to be grouped, and a number first settles most comparisons: file names begin alike.
    grouped = landed.groupBy(F.xxhash64(*LINE_KEY).alias("_line"), *LINE_KEY).agg(*aggs)
    out = [F.col(k) for k in LINE_KEY] + [F.col(f"_latest.{c}").alias(c) for c in carried]
    if with_history:
        out += [F.col("n_deliveries"), F.col("first_received_at")]
    return grouped.select(*out)


def by_line(landed: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """What readings and the `extra` cells are built from, all deliveries of a line in one task, so that they are sorted once."""
    cells = [c for c in extra if c in landed.columns]
    return landed.select(*LINE_KEY, *delivery_columns(landed), *cells).repartition(*LINE_KEY)


def dedupe_deliveries(landed: DataFrame) -> DataFrame:
    """Latest delivery of each line with all landed columns, plus `n_deliveries`."""
    cur = current_lines(landed, with_history=True)
    return cur.select(*landed.columns, "n_deliveries")


def select_present(df: DataFrame, wanted: Iterable[str], keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Keep `keep` and the wanted columns that exist, in list order; drop everything else."""
    present = [c for c in wanted if c in df.columns and c not in keep]
    return df.select(*keep, *present)


def select_whitelisted(df: DataFrame) -> DataFrame:
    """Key, date, time and the seven whitelisted sensor cells, as landed."""
    return select_present(df, WHITELIST)


def drop_empty_lines(df: DataFrame, cols: Sequence[str] = WHITELIST) -> DataFrame:
    """Drop lines whose kept cells are all null or blank.

    Runs on text, before sentinels become null, so a line of -200 values stays.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    all_blank = F.lit(True)
    for c in present:
        all_blank = all_blank & is_blank(c)
    return df.where(~all_blank)


def with_timestamp(df: DataFrame, date_col: str = "date_text", time_col: str = "time_text", out: str = "ts") -> DataFrame:
    """Add the local timestamp of the date and time text and drop both inputs."""
    return df.withColumn(out, landed_timestamp(date_col, time_col)).drop(date_col, time_col)


def sensor_values(cells: Mapping[str, str] = SENSOR_CELLS) -> list[Column]:
    """Parsed sensor columns, named by sensor, from their landed text cells."""
    return [sensor_number(cell).alias(name) for name, cell in cells.items()]


def sentinel_to_null(df: DataFrame, cells: Mapping[str, str] = SENSOR_CELLS, keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Key plus each sensor parsed to a number, with the -200 sentinel and junk as null."""
    present = {name: cell for name, cell in cells.items() if cell in df.columns}
    return df.select(*keep, *sensor_values(present))


def add_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add hour (0-23), dayofweek (Monday 0 to Sunday 6) and month (1-12) of a local timestamp."""
    return df.withColumns(
        {
            "hour": F.hour(ts).cast("int"),
            "dayofweek": F.weekday(ts).cast("int"),
            "month": F.month(ts).cast("int"),
        }
    )


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of `cols`, as each chart does before plotting."""
    return df.dropna(how="any", subset=list(cols))


def compact_types(df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Narrow sensors to 32-bit floats and calendar fields to one-byte integers.

    Meant for storage and display: compare and aggregate before narrowing,
    since a float is not equal to the double it came from.
    """
    casts = {s: F.col(s).cast("float") for s in sensors if s in df.columns}
    casts.update({c: F.col(c).cast("tinyint") for c in ("hour", "dayofweek", "month") if c in df.columns})
    return df.withColumns(casts)


def readings_from_lines(lines: DataFrame, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Typed readings of current lines: key, ids, ts, seven sensors, `extra` ones and calendar fields.

    Lines without a valid timestamp are dropped; lines whose sensors are all
    missing stay (the detector scores them on the stored medians).  The parsed
    values are emitted through `inline`, so the filter on the timestamp stays
    above the parse: the optimiser cannot push it into the projection, where
    it would parse every date and time twice.
    """
    present = {name: cell for name, cell in (SENSOR_CELLS | dict(extra or {})).items() if cell in lines.columns}
    parsed = F.struct(landed_timestamp("date_text", "time_text").alias("ts"), *sensor_values(present))
    typed = lines.select(*LINE_KEY, "station_id", "unit_id", F.inline(F.array(parsed)))
    return add_calendar(typed.where(F.col("ts").isNotNull()))


# Landed columns a clean reading is built from.
READING_INPUTS = ("station_id", "unit_id", "date_text", "time_text", *SENSOR_CELLS.values())


def delivery_columns(landed: DataFrame) -> list[str]:
    """The columns, without the key, that a delivery's reading is built from; absent sensor cells are left out."""
    return [c for c in (*READING_INPUTS, "received_at") if c in landed.columns]


def typed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Key, ids, received_at, ts (null if invalid) and the sensors whose cells exist, one row per delivery."""
    present = {name: cell for name, cell in SENSOR_CELLS.items() if cell in deliveries.columns}
    timestamp = landed_timestamp("date_text", "time_text").alias("ts")
    return deliveries.select(*LINE_KEY, "station_id", "unit_id", "received_at", timestamp, *sensor_values(present))


def clean_readings(landed: DataFrame, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Landed lines to clean readings: current delivery, parse, sentinel to null, calendar.

    The only shuffle groups the deliveries of each line; parsing runs after
    it, once per current line, on as many tasks as the shuffle has partitions.
    A sensor whose landed column is absent is absent from the readings too.
    `extra` names further sensors and their landed cells, which are parsed alike.
    """
    extra = dict(extra or {})
    readings = readings_from_lines(current_lines(landed, columns=(*READING_INPUTS, *extra.values())), extra)
    return readings.select(*[c for c in (*CLEAN_COLUMNS, *extra) if c in readings.columns])


def rejection_reason(cells: Iterable[str] = ALL_SENSOR_CELLS) -> Column:
    """Why a current line yields no reading: 'empty line', 'bad date' or 'bad time' (null if valid)."""
    empty = is_blank("date_text") & is_blank("time_text")
    for c in cells:
        empty = empty & is_blank(c)
    d_ok = date_is_valid("date_text")
    t_ok = time_is_valid("time_text")
    valid_ts = landed_timestamp("date_text", "time_text").isNotNull()
    return (
        F.when(valid_ts, F.lit(None).cast("string"))
        .when(empty, F.lit("empty line"))
        .when(~d_ok, F.lit("bad date"))
        .otherwise(F.lit("bad time"))
    )


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Current lines that cannot yield a reading, with the reason they were rejected."""
    keep = (*LINE_KEY, "station_id", "unit_id", "received_at", "date_text", "time_text")
    reason = rejection_reason([c for c in ALL_SENSOR_CELLS if c in lines.columns])
    # Emitted through inline so the filter on the reason does not evaluate the parse twice.
    tagged = lines.select(*keep, F.inline(F.array(F.struct(reason.alias("reason")))))
    return tagged.where(F.col("reason").isNotNull())
