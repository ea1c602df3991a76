"""Jobs that watch the network over time: causes of anomalies, thresholds, drift, calibration, gaps and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators import calibration, causes, detector, drift, estimation, gaps, ranges, thresholds
from sensorlens.operators.cleaning import by_line, clean_readings
from sensorlens.plans.common import MODEL_TABLES, clean, landed, materialized, scored, scored_table, stored_model
from sensorlens.schema import LINE_KEY, SENSORS
from sensorlens.session import new_run_dir
from sensorlens.sources.tables import table_path

REVIEW_PERIODS = (7, 30, 90)
# Metal-oxide responses, which are evidence for the hydrocarbon analyser beside the seven sensors.
METAL_OXIDE = ("pt08_s1_co", "pt08_s2_nmhc", "pt08_s3_nox", "pt08_s4_no2", "pt08_s5_o3")


def anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each sensor contributed to every flagged reading."""
    return causes.anomaly_causes(scored(spark, data_dir), stored_model(spark, data_dir))


def trailing_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off that flags 3% of the last 7, 30 and 90 days, for every day, from stored daily summaries."""
    inputs = [table_path(data_dir, t) for t in ("raw_readings", *MODEL_TABLES)]
    days = materialized(spark, "daily_score_summaries", inputs, lambda: thresholds.daily_summaries(scored_table(spark, data_dir)))
    return thresholds.trailing_thresholds(days, REVIEW_PERIODS)


def drift_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a unit's anomaly scores shifted for good against the rest of the network."""
    return drift.drift_onsets(scored(spark, data_dir))


def calibrate_metal_oxide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly calibration of each unit's metal-oxide sensors, and how well it holds the month after."""
    responses = {cell: cell for cell in calibration.RESPONSES.values()}
    return calibration.calibrate(clean_readings(landed(spark, data_dir), responses))


def fill_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with missing values filled from the same station's nearest time."""
    return gaps.fill_from_station(clean(spark, data_dir))


def unit_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal range of each unit's sensors by month of year and hour, and the readings outside it."""
    return ranges.unit_normal_ranges(clean(spark, data_dir))


def detect_with_hydrocarbons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector with the hydrocarbon analyser as an eighth sensor, its missing values estimated from the others."""
    extra = {"nmhc": "nmhc_gt"} | {cell: cell for cell in METAL_OXIDE}
    cleaned = new_run_dir(spark, "readings_with_hydrocarbons")
    clean_readings(by_line(landed(spark, data_dir), extra.values()), extra).write.parquet(cleaned)
    readings = spark.read.parquet(cleaned)  # the estimate reads them several times
    path = new_run_dir(spark, "estimated_hydrocarbons")
    estimated = estimation.estimate_sensor(readings, "nmhc", (*SENSORS, *METAL_OXIDE))
    estimated.withColumn("nmhc_filled", F.coalesce("nmhc", "nmhc_estimate")).write.parquet(path)
    filled = spark.read.parquet(path)
    model = detector.fit_detector(filled, LINE_KEY, (*SENSORS, "nmhc_filled"))
    return detector.detect_anomalies(filled, model).select(*LINE_KEY, "nmhc", "nmhc_estimate", "anomaly_score", "is_anomaly")
