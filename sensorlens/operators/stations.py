"""Station catalogue: normalised keys and network-wide comparisons.

Readings are aggregated per station before they meet the catalogue, so the
join is between two small tables whatever the size of the readings.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.numeric import round_half_even
from sensorlens.functions.text import normalized_key, trimmed_lower
from sensorlens.schema import SENSORS
from sensorlens.session import new_run_dir

# Last day of the monitoring period; a station removed after it is still in service.
PERIOD_END = dt.date(2005, 3, 31)


def station_catalog(stations: DataFrame, period_end: dt.date = PERIOD_END) -> DataFrame:
    """station_id, station_code, city_key, site_type_key and in_service per station."""
    in_service = F.col("removed_on").isNull() | (F.col("removed_on") > F.lit(period_end))
    return stations.select(
        "station_id",
        "station_code",
        normalized_key("city").alias("city_key"),
        trimmed_lower("site_type").alias("site_type_key"),
        in_service.alias("in_service"),
    )


def _per_station(scored: DataFrame) -> DataFrame:
    return scored.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_anomaly") == 1).alias("n_anomalies")
    )


def anomalies_by_station(scored: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings, anomalies and rate (2 decimals) per station, with its code and city key."""
    cat = station_catalog(stations).select("station_id", "station_code", "city_key")
    per = _per_station(scored)
    return per.join(cat, "station_id", "left").select(
        "station_id", "station_code", "city_key", "n_rows", "n_anomalies",
        round_half_even(F.col("n_anomalies") * 100.0 / F.col("n_rows"), 2).alias("rate_pct"),
    )


def anomalies_by_city(scored: DataFrame, stations: DataFrame) -> DataFrame:
    """Totals per normalised city; stations missing from the catalogue form the null city."""
    cat = station_catalog(stations).select("station_id", "city_key")
    per = _per_station(scored).join(cat, "station_id", "left")
    return per.groupBy("city_key").agg(
        F.count_distinct("station_id").alias("n_stations"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_anomalies").cast("long").alias("n_anomalies"),
    ).select("city_key", "n_stations", "n_rows", "n_anomalies", (F.col("n_anomalies") * 100.0 / F.col("n_rows")).alias("rate_pct"))


def orphan_station_readings(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations that have readings but no catalogue row: counts, units and time span."""
    per = clean.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("unit_id").alias("n_units"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return per.join(stations.select("station_id"), "station_id", "left_anti")


def corroborated_anomalies(scored: DataFrame, stations: DataFrame) -> DataFrame:
    """For each flagged reading, how many other stations of its city had readings and flags at the same time.

    Readings collapse to one row per station and time, then to one per city and time; a flagged
    reading's own station is always among those counted, so it is taken off again.
    """
    cities = station_catalog(stations).groupBy("station_id").agg(F.min("city_key").alias("city_key"))
    per_station = scored.groupBy("station_id", "ts").agg(F.max("is_anomaly").alias("flagged")).join(cities, "station_id")
    per_city = per_station.groupBy("city_key", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("flagged") == 1).alias("n_flagged")
    )
    flagged = scored.where(F.col("is_anomaly") == 1).select("source_file", "line_no", "station_id", "ts")
    counted = flagged.join(cities, "station_id", "left").join(per_city, ["city_key", "ts"], "left")
    return counted.select(
        "source_file", "line_no", "station_id", "ts", "city_key",
        F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_others"),
        F.coalesce(F.col("n_flagged") - 1, F.lit(0)).alias("n_others_flagged"),
        F.when(F.col("n") > 1, (F.col("n_flagged") - 1) / (F.col("n") - 1)).alias("share_flagged"),
    )


def _differences(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places in `values`, difference from the median of the other values of the same time `at`), where there are others.

    Leaving one value out moves the median by at most one place, so three middle values give the
    median of the others for all.
    """
    order = np.lexsort((values, at))
    counts = np.bincount(at)
    start, n = (np.cumsum(counts) - counts)[at[order]], counts[at[order]]
    rank, ranked = np.arange(len(order)) - start, values[order]
    several = n > 1
    order, start, n, rank = order[several], start[several], n[several], rank[several]
    low = (n - 2) // 2
    middle = [ranked[start + np.minimum(low + k, n - 1)] for k in range(3)]
    lower = np.where(rank > low, middle[0], middle[1])
    upper = np.where(n % 2 == 0, lower, np.where(rank > low + 1, middle[1], middle[2]))
    return order, values[order] - (lower + upper) / 2


def colocated_unit_drift(clean: DataFrame) -> DataFrame:
    """Monthly mean difference between a unit and the median of the other units at its station and time.

    Readings move once, to the others of their station and month, which are compared in one task.
    """
    schema = (
        "station_id long, unit_id long, variable string, month_start date, n_hours long, mean_diff double, mean_abs_diff double"
    )

    def compare(table: pa.Table) -> pa.Table:
        units = table["unit_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        unit, n_units = units.indices.to_numpy(), len(units.dictionary)
        times, at = np.unique(table["ts"].cast("int64").to_numpy(), return_inverse=True)
        # repeated readings of a unit and time count as their mean
        pairs, pair = np.unique(at * n_units + unit, return_inverse=True)
        found = []
        for s in SENSORS if n_units > 1 else ():
            values = table[s].to_numpy()
            known = ~np.isnan(values)
            n = np.bincount(pair[known], minlength=len(pairs))
            measured = np.flatnonzero(n)
            means = np.bincount(pair[known], values[known], minlength=len(pairs))[measured] / n[measured]
            places, diffs = _differences(pairs[measured] // n_units, means)
            of_unit = pairs[measured][places] % n_units
            hours = np.bincount(of_unit, minlength=n_units)
            held = np.flatnonzero(hours)
            sums = [np.bincount(of_unit, d, minlength=n_units)[held] / hours[held] for d in (diffs, np.abs(diffs))]
            found.append((np.full(len(held), s, object), held, hours[held], *sums))
        variable, held, *numbers = map(np.concatenate, zip(*found)) if found else ([], np.zeros(0, int), [], [], [])
        same = np.zeros(len(held), int)
        columns = [table["station_id"].take(same), units.dictionary.take(pa.array(held)), pa.array(variable, "string")]
        columns += [table["month_start"].take(same), *(pa.array(x, t) for x, t in zip(numbers, ("int64", "float64", "float64")))]
        return pa.table(columns, names=["station_id", "unit_id", "variable", "month_start", "n_hours", "mean_diff", "mean_abs_diff"])

    values = [F.col(s).cast("double").alias(s) for s in SENSORS]
    placed = clean.select("station_id", "unit_id", "ts", F.trunc("ts", "month").alias("month_start"), *values)
    drift = placed.groupBy("station_id", "month_start").applyInArrow(compare, schema)
    return drift.withColumns({c: F.round(c, 12) for c in ("mean_diff", "mean_abs_diff")})


def approx_station_ranges(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Sketch quartiles, fences and exact outlier counts of each sensor, per station and over all (null station).

    Quartiles are values of the group with a rank error of at most n / accuracy. All sensors of a
    reading are taken together: once for the sketches, once to count the values outside the fences.
    """
    values = clean.select("station_id", *[F.col(s).cast("double").alias(s) for s in SENSORS])
    sketched = [F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy).alias(f"q_{s}") for s in SENSORS]
    sketched += [F.count(s).alias(f"n_{s}") for s in SENSORS]

    def box(s: str) -> Column:
        q1, median, q3 = (F.col(f"q_{s}")[i] for i in range(3))
        reach = 1.5 * (q3 - q1)
        fields = {"n": F.col(f"n_{s}"), "q1": q1, "median": median, "q3": q3, "lower_fence": q1 - reach, "upper_fence": q3 + reach}
        return F.struct(*[c.alias(name) for name, c in fields.items()]).alias(s)

    boxes = [box(s) for s in SENSORS]
    stations = values.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(*sketched).select("station_id", *boxes)
    network = values.agg(*sketched).select(F.lit(None).cast("bigint").alias("station_id"), *boxes)
    path = new_run_dir(clean.sparkSession, "station_ranges")
    stations.unionByName(network).write.parquet(path)
    ranges = clean.sparkSession.read.parquet(path)

    own = ranges.where(F.col("station_id").isNotNull()).withColumnsRenamed({s: f"own_{s}" for s in SENSORS})
    overall = ranges.where(F.col("station_id").isNull()).select(*[F.col(s).alias(f"all_{s}") for s in SENSORS])
    fenced = values.join(own, "station_id", "left").join(F.broadcast(overall))  # one row for the whole network
    groups = [(of, s) for of in ("own", "all") for s in SENSORS]
    outside = fenced.groupBy("station_id").agg(
        *[
            F.count_if((F.col(s) < F.col(f"{of}_{s}.lower_fence")) | (F.col(s) > F.col(f"{of}_{s}.upper_fence"))).alias(f"{of}_{s}")
            for of, s in groups
        ]
    )
    counts = outside.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        (F.col("station_id") if of == "own" else F.lit(None).cast("bigint")).alias("at_id"),
                        F.lit(s).alias("sensor"), F.col(f"{of}_{s}").alias("c"),
                    )
                    for of, s in groups
                ]
            )
        )
    ).groupBy("at_id", "sensor").agg(F.sum("c").alias("n_outliers"))
    found = ranges.select("station_id", F.inline(F.array(*[F.struct(F.lit(s).alias("variable"), f"{s}.*") for s in SENSORS])))
    same = F.col("station_id").eqNullSafe(F.col("at_id")) & (F.col("variable") == F.col("sensor"))
    return found.where("n > 0").join(counts, same).drop("at_id", "sensor")
