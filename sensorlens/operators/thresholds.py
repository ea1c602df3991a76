"""The anomaly cut-off of any trailing period, from one small summary per day.

A day's raw scores are summarised once as a mergeable quantile sketch. A threshold for any
period is read from the merged summaries of its days, so a regular review never reads old
readings again. New readings only add summaries: several of the same day are merged too.

Summaries are also merged into blocks of 2, 4, 8 ... days, so that a period of n days takes
at most 2 log2(n) of them. All work here grows with the number of days, not of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a sketch. At 4096 a returned score is off by less than 0.1 % of the period's ranks.
SKETCH_SIZE = 4096


def daily_summaries(scores: DataFrame, ts: str = "ts", score: str = "raw_score", sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """(day, n, sketch) of the scores of each calendar day; null scores and times are left out."""
    known = scores.where(F.col(ts).isNotNull() & F.col(score).isNotNull())
    return known.groupBy(F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(score, sketch_size).alias("sketch")
    )


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The fewest blocks of 2**level days that make up the days [first, end)."""
    blocks = []
    for level in range(levels):
        low, high = F.shiftright(first + (2**level - 1), level), F.shiftright(end, level)
        low_odd, high_odd = low.bitwiseAND(1), high.bitwiseAND(1)
        taken = ((low < high) & (low_odd == 1), low), ((low + low_odd < high) & (high_odd == 1), high - 1)
        blocks += [F.when(wanted, F.struct(F.lit(level).alias("level"), block.alias("block"))) for wanted, block in taken]
    return F.array_compact(F.array(*blocks))


def trailing_thresholds(summaries: DataFrame, window_days: Sequence[int], contamination: float = 0.03) -> DataFrame:
    """(day, window_days, n_rows, threshold) for each day since the first and each length of period.

    A period ends with its day. The threshold is one of its scores, at about the rank above
    which the share `contamination` lies. Periods without readings have no row.
    """
    levels = max(window_days).bit_length()
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    merged = (F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    in_blocks = F.explode(F.array(*[F.struct(F.lit(j).alias("level"), F.shiftright(number, j).alias("block")) for j in range(levels)]))
    blocks = summaries.select("n", "sketch", in_blocks.alias("b")).groupBy("b.level", "b.block").agg(*merged)

    span = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    periods = days.select("day", F.explode(F.array(*map(F.lit, window_days))).alias("window_days"))
    needed = periods.select("*", F.inline(_blocks(number - F.col("window_days") + 1, number + 1, levels)))
    return (
        needed.join(blocks, ["level", "block"])
        .groupBy("day", "window_days")
        .agg(*merged)
        .select("day", "window_days", F.col("n").alias("n_rows"), F.kll_sketch_get_quantile_double("sketch", F.lit(1.0 - contamination)).alias("threshold"))
    )
