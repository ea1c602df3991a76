"""Jobs that fit, store, inspect and apply the anomaly model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators import detector, features, forest, quantiles
from sensorlens.operators.station_models import fit_per_group, label_fitted
from sensorlens.plans.common import clean, scored, scored_table, stored_model
from sensorlens.schema import LINE_KEY, SCORED_COLUMNS, SENSORS
from sensorlens.session import new_run_dir
from sensorlens.sources import model_store
from sensorlens.sources.tables import read_table


def fit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each model feature over the clean readings."""
    return features.fit_medians(clean(spark, data_dir), SENSORS)


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with missing model features filled by the stored medians."""
    m = stored_model(spark, data_dir)
    return features.impute(clean(spark, data_dir), m.features, m.medians, keep=LINE_KEY)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature after imputing its own median."""
    data = clean(spark, data_dir)
    medians = [r["median"] for r in features.fit_medians(data, SENSORS).orderBy("position").collect()]
    stats = features.fit_scaler(data, SENSORS, medians)
    rows = [(f, i, m, s) for i, (f, (m, s)) in enumerate(zip(SENSORS, stats))]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the clean readings under the stored medians, means and scales."""
    m = stored_model(spark, data_dir)
    return features.standardize(clean(spark, data_dir), m.features, m.medians, m.means, m.scales, keep=LINE_KEY)


def fit_isolation_forest(
    spark: SparkSession, data_dir: str, n_estimators: int = 100, max_samples: int = 256, seed: int = 42
) -> DataFrame:
    """Grow an isolation forest on the standardised clean readings; returns its nodes.

    Medians and scaler are fitted on the same readings first.  The nodes are
    written to the work folder and read back.
    """
    data = clean(spark, data_dir)
    medians = [r["median"] for r in features.fit_medians(data, SENSORS).orderBy("position").collect()]
    stats = features.fit_scaler(data, SENSORS, medians)
    z = data.select(*LINE_KEY, *features.z_columns(SENSORS, medians, [m for m, _ in stats], [s for _, s in stats]))
    nodes = forest.grow_forest(z, [f"z_{s}" for s in SENSORS], LINE_KEY, n_estimators, max_samples, seed)
    path = new_run_dir(spark, "fit_isolation_forest")
    nodes.write.parquet(path)
    return spark.read.parquet(path)


def raw_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, year, month, mean path and raw score of every clean reading under the stored forest.

    Read from the written scored table, so the forest is walked once for all jobs.
    """
    table = scored_table(spark, data_dir)
    return table.select(*LINE_KEY, F.year("ts").alias("year"), "month", "mean_path", "raw_score")


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean path length and raw isolation score of every clean reading."""
    return raw_scores(spark, data_dir).select(*LINE_KEY, "mean_path", "raw_score")


def _thresholds(raw: DataFrame, contaminations: Sequence[float]) -> DataFrame:
    probs = [1.0 - c for c in contaminations]
    names = [f"t{i}" for i in range(len(probs))]
    q = quantiles.exact_quantiles(raw, "raw_score", probs, names=names).collect()
    if not q:
        return raw.sparkSession.createDataFrame(
            [(float(c), 0, None, 0) for c in contaminations],
            "contamination double, n_rows bigint, threshold double, n_flagged bigint",
        )
    row = q[0]
    cuts = [float(row[n]) for n in names]
    counts = raw.agg(*[F.count_if(F.col("raw_score") > F.lit(t)).alias(f"n{i}") for i, t in enumerate(cuts)]).collect()[0]
    rows = [(float(c), int(row["n"]), cuts[i], int(counts[f"n{i}"])) for i, c in enumerate(contaminations)]
    return raw.sparkSession.createDataFrame(rows, "contamination double, n_rows bigint, threshold double, n_flagged bigint")


def fit_threshold(spark: SparkSession, data_dir: str, contamination: float = 0.03) -> DataFrame:
    """Exact raw-score cut-off flagging the contamination share, and how many rows it flags."""
    return _thresholds(raw_scores(spark, data_dir), [contamination])


def contamination_sweep(
    spark: SparkSession, data_dir: str, contaminations: Sequence[float] = (0.01, 0.02, 0.03, 0.05, 0.10)
) -> DataFrame:
    """Threshold and flagged readings for each assumed contamination share."""
    t = _thresholds(raw_scores(spark, data_dir), contaminations)
    return t.select(
        "contamination", "threshold", "n_flagged",
        F.coalesce(F.try_divide(F.col("n_flagged") * 100.0, F.col("n_rows")), F.lit(0.0)).alias("flagged_pct"),
    )


def approx_fit_threshold(spark: SparkSession, data_dir: str, contamination: float = 0.03, accuracy: int = 10_000) -> DataFrame:
    """Cut-off from a mergeable quantile sketch (rank error <= n / accuracy); counts are exact."""
    raw = raw_scores(spark, data_dir)
    q = quantiles.approx_quantiles(raw, "raw_score", [1.0 - contamination], accuracy=accuracy, names=["threshold"])
    joined = raw.select("raw_score", F.lit(0).alias("_all")).join(F.broadcast(q.withColumn("_all", F.lit(0))), "_all")
    return joined.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("raw_score") > F.col("threshold")).alias("n_flagged")
    ).select("n_rows", "threshold", "n_flagged")


def monthly_threshold_review(spark: SparkSession, data_dir: str, share: float = 0.97) -> DataFrame:
    """Per calendar month: the raw-score quantile and how many readings the stored threshold flags."""
    raw = raw_scores(spark, data_dir)
    threshold = stored_model(spark, data_dir).threshold
    q = quantiles.exact_quantiles(raw, "raw_score", [share], by=["year", "month"], names=["q97"]).drop("n")
    counts = raw.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("raw_score") > F.lit(threshold)).alias("n_flagged")
    )
    return counts.join(q, ["year", "month"], "left").select(
        F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), "n_rows", "q97", "n_flagged",
        (F.col("n_flagged") * 100.0 / F.col("n_rows")).alias("flagged_pct"),
    ).orderBy("year", "month")


def label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score, 0/1 flag and class label of every clean reading."""
    return scored(spark, data_dir).select(*LINE_KEY, "anomaly_score", "is_anomaly", "label")


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored readings: impute, standardise, isolation score, label and project; written once."""
    return scored(spark, data_dir)


def fit_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal axes of the standardised clean readings with explained variance ratios."""
    m = stored_model(spark, data_dir)
    z = features.standardize(clean(spark, data_dir), m.features, m.medians, m.means, m.scales)
    zc = [f"z_{f}" for f in m.features]
    means, axes, ratios = features.fit_pca(z, zc)
    rows = [(k + 1, f, float(axes[k][p]), float(means[p]), float(ratios[k])) for k in range(axes.shape[0]) for p, f in enumerate(m.features)]
    return spark.createDataFrame(rows, "component int, feature string, loading double, mean double, ratio double")


def project_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean reading projected on the stored principal axes."""
    m = stored_model(spark, data_dir)
    z = features.standardize(clean(spark, data_dir), m.features, m.medians, m.means, m.scales, keep=LINE_KEY)
    return z.select(*LINE_KEY, *features.projection_columns([f"z_{f}" for f in m.features], m.pca_means, m.loadings))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained variance ratio per stored principal component and cumulated."""
    return model_store.explained_variance_table(read_table(spark, data_dir, "model_params"))


def describe_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's parameters and features, numbered from 1."""
    return model_store.describe_model(spark, stored_model(spark, data_dir))


def models_equal(a: model_store.DetectorModel, b: model_store.DetectorModel) -> bool:
    if a != b:
        return False
    return a.forest.same_as(b.forest)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the model as tables in a fresh folder, load it back and check it is identical.

    Refuses a model whose features are absent from the readings.  Returns the
    reloaded node table.
    """
    original = stored_model(spark, data_dir)
    features.require_columns(clean(spark, data_dir), original.features)
    folder = model_store.save_model(spark, original, new_run_dir(spark, "model"))
    reloaded = model_store.load_model(spark, folder)
    if not models_equal(original, reloaded):
        raise RuntimeError("reloaded model differs from the stored one")
    return spark.read.parquet(f"{folder}/model_nodes.parquet").select("tree_id", "node_id", "feature", "cut", "size")


def fit_detector(
    spark: SparkSession,
    data_dir: str,
    n_estimators: int = 100,
    max_samples: int = 256,
    contamination: float = 0.03,
    seed: int = 42,
) -> DataFrame:
    """Train the whole detector on the clean readings and write its model tables.

    Returns the written parameter row (model id, trees, sample size, threshold,
    explained variance).
    """
    data = clean(spark, data_dir)
    model = detector.fit_detector(data, LINE_KEY, SENSORS, n_estimators, max_samples, contamination, seed)
    folder = model_store.save_model(spark, model, new_run_dir(spark, "model"))
    return spark.read.parquet(f"{folder}/model_params.parquet")


def fit_station_detectors(
    spark: SparkSession,
    data_dir: str,
    n_estimators: int = 100,
    max_samples: int = 256,
    contamination: float = 0.03,
    seed: int = 42,
) -> DataFrame:
    """One detector per station, each with its own medians, scaler, forest and threshold.

    Returns every clean reading scored by its own station's model: key,
    station_id, ts, raw_score, threshold, anomaly_score, is_anomaly, label.
    """
    data = clean(spark, data_dir)
    fitted = fit_per_group(data, "station_id", LINE_KEY, SENSORS, n_estimators, max_samples, contamination, seed)
    return label_fitted(fitted, "station_id", LINE_KEY)


def station_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean reading under the detector of its own station, so that each site has its own normal range."""
    return fit_station_detectors(spark, data_dir).select(
        *LINE_KEY, "station_id", "raw_score", "threshold", "anomaly_score", "is_anomaly"
    )


def train_store_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the detector on the clean readings, store it, and score every reading with the stored copy.

    Writes the model tables and the scored table; returns the latter.
    """
    data = clean(spark, data_dir)
    folder = model_store.save_model(spark, detector.fit_detector(data, LINE_KEY, SENSORS), new_run_dir(spark, "model"))
    scores = new_run_dir(spark, "newly_scored_readings")
    detector.detect_anomalies(data, model_store.load_model(spark, folder)).write.parquet(scores)
    return spark.read.parquet(scores).select(*SCORED_COLUMNS)
