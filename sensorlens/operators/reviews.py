"""Manual review verdicts and their agreement with the detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.text import verdict_key

READING_KEY = ("station_id", "unit_id", "reading_ts")
POSITIVE_VERDICTS = ("sensor_fault", "pollution_event")
NEGATIVE_VERDICTS = ("normal",)


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Latest verdict per reviewed reading (latest reviewed_at, ties to the larger review_id)."""
    latest = F.max_by(F.struct("review_id", "verdict"), F.struct("reviewed_at", "review_id"))
    agg = reviews.groupBy(*READING_KEY).agg(latest.alias("_cur"), F.count(F.lit(1)).alias("n_reviews"))
    return agg.select(
        *READING_KEY,
        F.col("_cur.review_id").alias("review_id"),
        verdict_key(F.col("_cur.verdict")).alias("verdict"),
        "n_reviews",
    )


def _ratio(num, den):
    return F.when(den > 0, num / den)


def judged_readings(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Flag, score and truth (a real anomaly or not) of every scored reading with a current verdict."""
    cur = current_reviews(reviews).where(F.col("verdict").isin(*POSITIVE_VERDICTS, *NEGATIVE_VERDICTS))
    readings = scored.select("station_id", "unit_id", F.col("ts").alias("reading_ts"), "is_anomaly", "anomaly_score")
    return readings.join(cur.select(*READING_KEY, "verdict"), list(READING_KEY), "inner").select(
        "is_anomaly", "anomaly_score", F.col("verdict").isin(*POSITIVE_VERDICTS).alias("truth")
    )


def review_agreement(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the flag against current verdicts."""
    joined = judged_readings(scored, reviews)
    truth = F.col("truth")
    pred = F.col("is_anomaly") == 1
    counts = joined.agg(
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & truth).alias("fn"),
        F.count_if(~pred & ~truth).alias("tn"),
    )
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    with_pr = counts.select("tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select("*", f1.alias("f1"))


def unreviewed_anomalies(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Flagged readings without any review (a review with a null verdict still counts)."""
    reviewed = reviews.select("station_id", "unit_id", F.col("reading_ts").alias("ts")).distinct()
    flagged = scored.where(F.col("is_anomaly") == 1).select("source_file", "line_no", "station_id", "unit_id", "ts", "anomaly_score")
    return flagged.join(reviewed, ["station_id", "unit_id", "ts"], "left_anti").select(
        "source_file", "line_no", "station_id", "unit_id", "ts", "anomaly_score"
    )


def calibrate_threshold(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """The score cut with the best F1 against current verdicts, the ROC area and the share it flags.

    Counts of readings at or above each score are running sums.  They run inside score ranges
    of a ten-thousandth, on top of the totals of the ranges above, so no task sorts all scores.
    """
    score_range = F.floor(F.col("anomaly_score") * 10_000)
    scores = (
        judged_readings(scored, reviews)
        .groupBy(score_range.alias("range"), "anomaly_score")
        .agg(F.count_if("truth").alias("pos"), F.count_if(~F.col("truth")).alias("neg"))
    )
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = scores.groupBy("range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).select(
        "range",
        F.coalesce(F.sum("p").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("neg_above"),
        F.sum("p").over(everything).alias("positives"),
    )
    so_far = Window.partitionBy("range").orderBy(F.desc("anomaly_score")).rowsBetween(Window.unboundedPreceding, 0)
    cuts = scores.join(ranges, "range").select(
        "anomaly_score", "pos", "neg", "positives",
        (F.col("pos_above") + F.sum("pos").over(so_far)).alias("tp"),
        (F.col("neg_above") + F.sum("neg").over(so_far)).alias("fp"),
    )
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("positives"))
    # Twice the number of pairs in which the positive reading scores higher; equal scores count half.
    won = F.col("neg").cast("decimal(19,0)") * (2 * F.col("tp") - F.col("pos"))
    best = cuts.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("n_positive"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("n_negative"),
        F.sum(won).cast("double").alias("won"),
        F.max_by(F.struct("anomaly_score", "tp", "fp", f1.alias("f1")), F.struct(f1, "anomaly_score")).alias("best"),
    ).collect()[0]
    p, n, cut = best["n_positive"], best["n_negative"], best["best"] if best["n_positive"] else None
    flagged = scored.agg(F.avg((F.col("anomaly_score") >= F.lit(cut["anomaly_score"])).cast("double")).alias("s")) if cut else None
    row = (
        p, n,
        best["won"] / (2.0 * p * n) if p and n else None,
        *((cut["anomaly_score"], cut["tp"] / (cut["tp"] + cut["fp"]), cut["tp"] / p, cut["f1"], flagged.collect()[0]["s"]) if cut else [None] * 5),
    )
    return scored.sparkSession.createDataFrame(
        [row],
        "n_positive bigint, n_negative bigint, roc_auc double, best_cut double, precision double, recall double, "
        "f1 double, flagged_share double",
    )
