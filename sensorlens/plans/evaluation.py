"""Jobs that measure how well the stored model separates the two classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators import evaluation
from sensorlens.plans.common import scored, scored_with_z, stored_model
from sensorlens.schema import LINE_KEY


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A repeatable uniform sample of min(n, rows) scored readings."""
    return evaluation.seeded_sample(scored(spark, data_dir), n, seed, LINE_KEY).select(*LINE_KEY, "is_anomaly")


def silhouette_score(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Mean silhouette of normal against anomalous readings on a seeded sample, in z space."""
    z, zc = scored_with_z(spark, data_dir)
    m, s = evaluation.silhouette(z, zc, "is_anomaly", n, seed, LINE_KEY)
    return evaluation.metric_row(spark, {"n_sample": m, "silhouette": s}, "n_sample bigint, silhouette double")


def davies_bouldin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Davies-Bouldin index of normal against anomalous readings on all rows, in z space."""
    z, zc = scored_with_z(spark, data_dir)
    counts, db = evaluation.davies_bouldin(z, zc, "is_anomaly")
    return evaluation.metric_row(
        spark,
        {"n_normal": counts.get(0, 0), "n_anomalous": counts.get(1, 0), "davies_bouldin": db},
        "n_normal bigint, n_anomalous bigint, davies_bouldin double",
    )


def model_evaluation(spark: SparkSession, data_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Silhouette on a sample, Davies-Bouldin on all rows and the stored explained variance."""
    z, zc = scored_with_z(spark, data_dir)
    _, sil = evaluation.silhouette(z, zc, "is_anomaly", n, seed, LINE_KEY)
    counts, db = evaluation.davies_bouldin(z, zc, "is_anomaly")
    ev = list(stored_model(spark, data_dir).explained_variance) + [None, None]
    total = None if ev[0] is None or ev[1] is None else ev[0] + ev[1]
    return evaluation.metric_row(
        spark,
        {
            "silhouette": sil,
            "davies_bouldin": db,
            "explained_variance_1": ev[0],
            "explained_variance_2": ev[1],
            "explained_variance_total": total,
            "n_rows": sum(counts.values()),
        },
        "silhouette double, davies_bouldin double, explained_variance_1 double, explained_variance_2 double, "
        "explained_variance_total double, n_rows bigint",
    )
