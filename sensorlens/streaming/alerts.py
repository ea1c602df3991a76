"""Live alerts: one opens when a unit is flagged three times in a row and closes after a quiet day.

The stream keeps, for each unit, the first delivery of its recent lines as keyed state, and works
the unit's alerts out again whenever a line arrives. So lines may arrive in any order: a late
reading can still break a row of flagged hours or join an alert. State older than `keep` is reduced
to its alerts, as long as no alert could still reach across.

Each batch logs the alerts of the units it changed. Whether an alert is closed follows from the
newest reading of any unit, so `alert_view` decides that when it is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from sensorlens.functions.timing import local_literal, micros_between
from sensorlens.operators.cleaning import typed_deliveries
from sensorlens.operators.detector import detect_anomalies
from sensorlens.schema import LINE_KEY
from sensorlens.sources.model_store import DetectorModel
from sensorlens.streaming.batch_log import COMPACT_EVERY, BatchLog
from sensorlens.streaming.scoring import landed_stream

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DAY = 24 * 3_600_000_000  # times are microseconds of the local clock since 1970
EPOCH = dt.datetime(1970, 1, 1)
#: How long a line stays in the state, where it takes 35 bytes. Lines may be read in any order within that time.
KEEP = dt.timedelta(days=400)
IN_A_ROW = 3

LINE = np.dtype([("line", "i8"), ("received", "i8"), ("ts", "i8"), ("counted", "?"), ("flagged", "?"), ("score", "f8")])
ALERT = np.dtype([("opened", "i8"), ("last", "i8"), ("n_flagged", "i8"), ("max_score", "f8")])

ALERT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("latest", T.LongType()),
        *[T.StructField(c, T.DoubleType() if c == "max_score" else T.LongType()) for c in ALERT.names],
        T.StructField("batch", T.LongType()),
    ]
)


def find_alerts(lines: np.ndarray) -> np.ndarray:
    """Alerts of one unit from its lines. A time is flagged if any counted line there is."""
    lines = np.sort(lines[lines["counted"]], order="ts")
    times, first = np.unique(lines["ts"], return_index=True)
    if not len(times):
        return np.zeros(0, ALERT)
    flagged = np.logical_or.reduceat(lines["flagged"], first)
    scores = np.maximum.reduceat(lines["score"], first)
    at = np.flatnonzero(flagged)
    opens = np.zeros(len(times), bool)
    if len(times) >= IN_A_ROW:
        row = np.lib.stride_tricks.sliding_window_view(flagged, IN_A_ROW).all(axis=1)
        opens[IN_A_ROW - 1 :] = row & (times[IN_A_ROW - 1 :] - times[: 1 - IN_A_ROW] < DAY)
    # flagged times at most a day apart belong together; each such run has one alert at most
    alerts = []
    for run in np.split(at, np.flatnonzero(np.diff(times[at]) > DAY) + 1):
        opened = run[opens[run]][:1]
        if len(opened):
            members = run[run > opened[0] - IN_A_ROW]
            alerts.append((times[opened[0]], times[run[-1]], len(members), scores[members].max()))
    return np.array(alerts, ALERT)


def settled_until(lines: np.ndarray, keep: int) -> int:
    """A time, at least `keep` before the last arrival, with a quiet day before it: earlier alerts are final."""
    limit = int(lines["received"].max()) - keep
    flagged = np.unique(lines["ts"][lines["counted"] & lines["flagged"] & (lines["ts"] < limit)])
    for time in flagged[::-1]:
        if limit - time > DAY:
            break
        limit = int(time)
    return limit


class AlertWatch(StatefulProcessor):
    """State of one unit: its recent lines and the alerts of settled times."""

    def __init__(self, keep: dt.timedelta = KEEP):
        self.keep = keep // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("unit", "lines binary, alerts binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        new = [np.rec.fromarrays([part[c] for c in LINE.names], dtype=LINE) for part in rows]
        known = self.state.get() if self.state.exists() else (b"", b"")
        lines = np.concatenate([np.frombuffer(known[0], LINE), *new])
        lines = lines[np.lexsort((lines["received"], lines["line"]))]
        lines = lines[np.append(True, lines["line"][1:] != lines["line"][:-1])]  # first deliveries
        settled, found = np.frombuffer(known[1], ALERT), find_alerts(lines)
        alerts = np.concatenate([settled, found])

        until = settled_until(lines, self.keep)
        old = (lines["received"] < until) & (~lines["counted"] | (lines["ts"] < until))
        self.state.update((lines[~old].tobytes(), np.concatenate([settled, found[found["last"] < until]]).tobytes()))

        counted = lines["ts"][lines["counted"]]
        latest = int(counted.max()) if len(counted) else None
        out = pd.DataFrame(alerts if len(alerts) else [dict.fromkeys(ALERT.names)], columns=ALERT.names)
        yield out.assign(unit_id=key[0], latest=latest, batch=0)[ALERT_LOG_SCHEMA.fieldNames()]

    def close(self) -> None:
        pass


def _latest_per_unit(log_rows: DataFrame) -> DataFrame:
    """The rows of each unit's last batch, and its newest reading of all."""
    newest = log_rows.groupBy(F.col("unit_id").alias("u")).agg(F.max("batch").alias("b"), F.max("latest").alias("newest"))
    last = log_rows.join(newest, F.col("unit_id").eqNullSafe(F.col("u")) & (F.col("batch") == F.col("b")))
    return last.withColumn("latest", F.col("newest")).select(*log_rows.columns)


def start_alert_stream(
    spark: SparkSession,
    landing_dir: str,
    model: DetectorModel,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: dt.timedelta = dt.timedelta(hours=48),
    keep: dt.timedelta = KEEP,
    files_per_batch: int = 50,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
):
    """Start the alert stream; returns the StreamingQuery.

    Only a line's first delivery counts, and only if received at most `lateness` after its hour.
    Lines stay in the state for `keep`. The checkpoint holds the state, so a restarted stream goes on where
    it stopped; a repeated batch replaces its own log folder. The stream runs in a session of its own, as
    keyed state needs another state store.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    log = BatchLog(f"{sink_dir}/log", ALERT_LOG_SCHEMA)
    epoch, limit = local_literal(EPOCH), lateness // dt.timedelta(microseconds=1)

    landed = landed_stream(session, landing_dir, files_per_batch)
    typed = typed_deliveries(landed).where(F.col("received_at").isNotNull())
    lines = detect_anomalies(typed, model).select(
        "unit_id",
        F.xxhash64(*LINE_KEY).alias("line"),
        micros_between(epoch, "received_at").alias("received"),
        F.coalesce(micros_between(epoch, "ts"), F.lit(0)).alias("ts"),
        F.coalesce(micros_between("ts", "received_at") <= limit, F.lit(False)).alias("counted"),
        (F.col("is_anomaly") == 1).alias("flagged"),
        F.col("anomaly_score").alias("score"),
    )
    alerts = lines.groupBy("unit_id").transformWithStateInPandas(AlertWatch(keep), ALERT_LOG_SCHEMA, "Update", "None")

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)
        if (batch_id + 1) % compact_every == 0:
            log.compact(spark, _latest_per_unit)

    writer = alerts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def alert_view(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All alerts so far: unit_id, opened_ts, last_flagged_ts, n_flagged, max_score and closed_ts, null while open."""
    rows = _latest_per_unit(BatchLog(f"{sink_dir}/log", ALERT_LOG_SCHEMA).read(spark))
    newest = rows.agg(F.max("latest").alias("newest"))  # one row

    def local(micros: Column) -> Column:
        return F.timestamp_add("MICROSECOND", micros, local_literal(EPOCH))

    closes = F.col("last") + DAY
    return rows.where("opened IS NOT NULL").crossJoin(F.broadcast(newest)).select(
        "unit_id",
        local(F.col("opened")).alias("opened_ts"),
        local(F.col("last")).alias("last_flagged_ts"),
        "n_flagged",
        "max_score",
        F.when(F.col("newest") > closes, local(closes)).alias("closed_ts"),
    )
