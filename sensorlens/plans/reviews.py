"""Jobs that compare the detector with manual review verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators import reviews
from sensorlens.plans.common import scored
from sensorlens.sources.tables import read_reviews


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest normalised verdict per reviewed reading."""
    return reviews.current_reviews(read_reviews(spark, data_dir))


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the flag against current verdicts."""
    return reviews.review_agreement(scored(spark, data_dir), read_reviews(spark, data_dir))


def unreviewed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged readings nobody has reviewed yet."""
    return reviews.unreviewed_anomalies(scored(spark, data_dir), read_reviews(spark, data_dir))


def calibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off with the best F1 against manual verdicts, its ROC area and the share of readings it flags."""
    return reviews.calibrate_threshold(scored(spark, data_dir), read_reviews(spark, data_dir))
