"""Exact and approximate quantiles that scale with the table.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer, which breaks on continuous values such as anomaly scores
over a large table.  `exact_quantiles` reads the values twice instead:

1. a sketch per group gives count, min, max and a narrow bracket around each
   wanted quantile;
2. the values below a bracket are counted and those inside it collapsed to counts,
   which a running sum in a window partitioned by bracket ranks.

Brackets that would still be large are cut into buckets first, as often as it takes.
A sketch is right with high probability only, so a rank that its bracket misses is
looked for again in a wider one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.session import new_run_dir

#: Parts that a large bracket is cut into.
BUCKETS = 65_536


def _position(p: float, method: str) -> Column:
    """0-based position, possibly between two ranks, of quantile p among `_n` values."""
    if method == "linear":
        return F.lit(float(p)) * (F.col("_n") - 1)
    if method == "hazen":
        return F.least(F.greatest(F.col("_n") * F.lit(float(p)) + 0.5, F.lit(1.0)), F.col("_n").cast("double")) - 1.0
    raise ValueError(f"unknown quantile method {method!r}")


def _worked_out(df: DataFrame, few: bool) -> DataFrame:
    """`df` as a table that is not worked out again: `few` rows pass the driver, others the work folder."""
    spark = df.sparkSession
    if few:
        return spark.createDataFrame(df.collect(), df.schema)
    path = new_run_dir(spark, "quantiles")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _first_brackets(values: DataFrame, keys: Sequence[str], positions: Sequence[Column], probs: Sequence[float], size: int) -> DataFrame:
    """A bracket around each wanted quantile of each group, from one sketch; all values if a group is small."""
    margin = min(12.0 / size, 1.0)  # over four times the sketch's usual error
    stats = values.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.kll_sketch_agg_double("_v", max(size, 8)).alias("_sketch"),
    )
    ends = [[min(max(p + m, 0.0), 1.0) for p in probs] for m in (-margin, margin)]
    near = [F.kll_sketch_get_quantile_double("_sketch", F.array(*map(F.lit, end))) for end in ends]
    brackets = []
    for i, (x, p) in enumerate(zip(positions, probs)):
        low, high = (F.when((F.col("_n") > size) & (0 < p + m < 1), q[i]) for m, q in zip((-margin, margin), near))
        ranks = F.array_distinct(F.array(*[r(x).cast("bigint") for r in (F.floor, F.ceil)]))
        fields = {"_q": F.lit(i), "_lo": F.coalesce(low, "_min"), "_hi": F.coalesce(high, "_max"), "_ranks": ranks}
        brackets.append(F.struct(*[value.alias(name) for name, value in fields.items()]))
    group = [f"_k{i}" for i in range(len(keys))]
    first = stats.where(F.col("_n") > 0).select(*group, "_n", F.inline(F.array(*brackets)))
    inside = F.when(F.col("_n") > size, F.col("_n") * min(2 * margin, 1.0)).otherwise(F.col("_n"))
    return first.select("*", F.lit(None).cast("bigint").alias("_below"), inside.cast("bigint").alias("_size"))


def _split_brackets(values: DataFrame, brackets: DataFrame, keys: Sequence[str], part: Column) -> DataFrame:
    """Cut each bracket into parts and keep the parts that hold a wanted rank, as new brackets.

    Where it is not known yet how many values lie below a bracket, they are counted as one more part.
    """
    inside = (F.col("_v") <= F.col("_hi")) & (F.col("_below").isNull() | (F.col("_v") >= F.col("_lo")))
    for i, c in enumerate(keys):
        inside = inside & F.col(c).eqNullSafe(F.col(f"_k{i}"))
    # Without groups there are at most two brackets for each wanted quantile.
    joined = values.join(brackets if keys else F.broadcast(brackets), inside)
    bracket = [*[f"_k{i}" for i in range(len(keys))], "_q", "_lo"]
    parts = joined.groupBy(*bracket, F.when(F.col("_v") >= F.col("_lo"), part).alias("_part")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_from"), F.max("_v").alias("_to"),
        # The one or two ranks go as numbers: Spark would sort all values to aggregate an array.
        *[F.first(c).alias(c) for c in ("_n", "_below")],
        *[F.first(F.get("_ranks", F.lit(i))).alias(f"_rank{i}") for i in range(2)],
    ).withColumn("_ranks", F.array("_rank0", "_rank1"))
    running = Window.partitionBy(*bracket).orderBy(F.asc_nulls_first("_part")).rowsBetween(Window.unboundedPreceding, 0)
    upto = parts.withColumn("_upto", F.coalesce("_below", F.lit(0)) + F.sum("_c").over(running)).where("_part IS NOT NULL")
    held = F.filter("_ranks", lambda r: (r >= F.col("_upto") - F.col("_c")) & (r < F.col("_upto")))
    return upto.select(
        *bracket[:-1], "_n", F.col("_from").alias("_lo"), F.col("_to").alias("_hi"), held.alias("_ranks"),
        (F.col("_upto") - F.col("_c")).alias("_below"), F.col("_c").alias("_size"),
    ).where(F.size("_ranks") > 0)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = "linear",
    names: Sequence[str] | None = None,
    sketch_size: int = 4096,
    ranked_at_once: int = 1 << 22,
) -> DataFrame:
    """Exact quantiles of `value` per group, skipping nulls and NaN.

    `method` is "linear" (0-based position p (n - 1), as SQL `percentile`) or
    "hazen" (1-based position n p + 0.5 clamped to [1, n], as box plots use).
    Returns the group columns, `n` and one column per probability; groups with
    no values are absent.  Brackets with more than `ranked_at_once` values are cut
    before they are ranked; the result does not depend on that or on `sketch_size`.
    """
    by = list(by)
    names = list(names or [f"q{i}" for i in range(len(probs))])
    v = F.col(value).cast("double")
    values = df.where(v.isNotNull() & ~F.isnan(v)).select(*by, v.alias("_v"))
    group = [f"_k{i}" for i in range(len(by))]
    positions = [_position(p, method) for p in probs]

    brackets = _worked_out(_first_brackets(values, by, positions, probs, sketch_size), few=not by)
    n_groups = brackets.where("_q = 0").count()
    share = (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))
    bucket = F.when(F.col("_hi") > F.col("_lo"), F.least(F.floor(share * BUCKETS), F.lit(BUCKETS - 1))).otherwise(F.lit(0))
    largest = math.inf
    while (size := brackets.agg(F.max(F.when(F.col("_hi") > F.col("_lo"), F.col("_size")))).first()[0] or 0) > ranked_at_once:
        if size == largest:  # infinite values cannot be cut
            break
        largest = size
        brackets = _worked_out(_split_brackets(values, brackets, by, bucket), few=not by)
    # Parts of a single value each: the value at every wanted rank.
    found = _split_brackets(values, brackets, by, F.col("_v"))
    entries = F.transform("_ranks", lambda r: F.struct(F.struct(F.col("_q"), r), F.col("_lo")))
    at = F.map_from_entries(F.flatten(F.collect_list(entries)))
    per_group = found.groupBy(*group).agg(F.first("_n").alias("_n"), at.alias("_at")).where(F.col("_n").isNotNull())

    def quantile(i: int, x: Column) -> Column:
        low, high = (F.col("_at")[F.struct(F.lit(i), r(x).cast("bigint"))] for r in (F.floor, F.ceil))
        return F.when(x > F.floor(x), low + (x - F.floor(x)) * (high - low)).otherwise(low)

    out = _worked_out(
        per_group.select(
            *[F.col(k).alias(c) for c, k in zip(by, group)], F.col("_n").alias("n"),
            *[quantile(i, x).alias(name) for i, (x, name) in enumerate(zip(positions, names))],
        ),
        few=not by,
    )
    if out.dropna(subset=names).count() < n_groups:
        return exact_quantiles(df, value, probs, by, method, names, sketch_size // 8, ranked_at_once)
    return out


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Quantiles with rank error at most n / accuracy, one mergeable sketch per group.

    Each returned value is a value of the column.  The sketch is built per
    partition and merged, so its memory does not grow with the table.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    q = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
