"""The anomaly model as three small tables: features, tree nodes and parameters.

A model is fitted once and stored as Parquet so that later jobs score without
refitting.  Loading collects the tables to the driver; their size is fixed by
the model (features x 1, trees x nodes, 1 row), never by the data, and is
checked before collecting.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

import numpy as np
from pandas import NA as pd_NA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlens.functions.numeric import average_path_length

FEATURES_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("pca_mean", T.DoubleType()),
        T.StructField("loadings", T.ArrayType(T.DoubleType())),
    ]
)

NODES_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("cut", T.DoubleType()),
        T.StructField("size", T.IntegerType()),
    ]
)

PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_samples", T.IntegerType()),
        T.StructField("psi", T.IntegerType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("random_state", T.LongType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("explained_variance", T.ArrayType(T.DoubleType())),
        T.StructField("trained_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Forest:
    """Isolation trees in heap layout: the children of node i are 2i + 1 and 2i + 2.

    Arrays are indexed [tree, node].  `feature` is -1 where the stored feature
    is null, which makes the node a leaf.  `cut` is NaN where the stored cut is
    null: a comparison with it is never true, so a row goes right.
    `present` marks stored nodes and `cut_null` null cuts, so the tables can be
    written back exactly as they were read.
    """

    feature: np.ndarray
    cut: np.ndarray
    size: np.ndarray
    present: np.ndarray
    cut_null: np.ndarray

    @property
    def n_trees(self) -> int:
        return int(self.feature.shape[0])

    @property
    def depth(self) -> int:
        """Deepest level holding a node (root is level 0)."""
        ids = np.nonzero(self.present.any(axis=0))[0]
        return int(math.floor(math.log2(ids.max() + 1))) if len(ids) else 0

    def leaf_path(self) -> np.ndarray:
        """Path length credited at each node if it is a leaf: depth + c(size)."""
        n_nodes = self.feature.shape[1]
        depth = np.floor(np.log2(np.arange(n_nodes) + 1.0))
        c = np.vectorize(average_path_length, otypes=[float])(np.maximum(self.size, 0))
        return depth[None, :] + c

    @staticmethod
    def from_rows(tree_id, node_id, feature, cut, size) -> "Forest":
        tree_id = np.asarray(tree_id, dtype=np.int64)
        node_id = np.asarray(node_id, dtype=np.int64)
        n_trees = int(tree_id.max()) + 1 if len(tree_id) else 0
        n_nodes = int(node_id.max()) + 1 if len(node_id) else 1
        feat = np.full((n_trees, n_nodes), -1, dtype=np.int32)
        cuts = np.full((n_trees, n_nodes), np.nan, dtype=np.float64)
        cut_null = np.ones((n_trees, n_nodes), dtype=bool)
        sizes = np.zeros((n_trees, n_nodes), dtype=np.int64)
        present = np.zeros((n_trees, n_nodes), dtype=bool)
        f = np.array([-1 if _is_null(v) else int(v) for v in feature], dtype=np.int32)
        c_null = np.array([_is_null(v) for v in cut], dtype=bool)
        cv = np.array([np.nan if n else float(v) for v, n in zip(cut, c_null)], dtype=np.float64)
        feat[tree_id, node_id] = f
        cuts[tree_id, node_id] = cv
        cut_null[tree_id, node_id] = c_null
        sizes[tree_id, node_id] = np.asarray(size, dtype=np.int64)
        present[tree_id, node_id] = True
        forest = Forest(feat, cuts, sizes, present, cut_null)
        forest.validate()
        return forest

    def validate(self) -> None:
        if not self.present[:, 0].all():
            raise ValueError("every tree needs a root node 0")
        internal = np.argwhere(self.feature >= 0)
        for t, i in internal:
            for child in (2 * i + 1, 2 * i + 2):
                if child >= self.present.shape[1] or not self.present[t, child]:
                    raise ValueError(f"tree {t}: node {i} splits but child {child} is missing")

    def rows(self) -> list[tuple[int, int, int | None, float | None, int]]:
        out = []
        for t, i in np.argwhere(self.present):
            f = int(self.feature[t, i])
            c = None if self.cut_null[t, i] else float(self.cut[t, i])
            out.append((int(t), int(i), None if f < 0 else f, c, int(self.size[t, i])))
        return out

    def same_as(self, other: "Forest") -> bool:
        """True when both forests hold the same nodes with the same values, bit for bit."""
        pairs = ((self.feature, other.feature), (self.size, other.size), (self.present, other.present), (self.cut_null, other.cut_null))
        if not all(a.shape == b.shape and np.array_equal(a, b) for a, b in pairs):
            return False
        return bool(np.array_equal(self.cut.view(np.int64), other.cut.view(np.int64)))


def _is_null(v) -> bool:
    if v is None:
        return True
    try:
        return bool(v is pd_NA) or (isinstance(v, float) and math.isnan(v))
    except TypeError:
        return False


@dataclass(frozen=True)
class DetectorModel:
    """Imputation, standardisation, isolation forest, threshold and two principal axes."""

    model_id: str
    features: tuple[str, ...]
    medians: tuple[float, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    pca_means: tuple[float, ...]
    loadings: tuple[tuple[float, ...], ...]
    forest: Forest = field(compare=False)
    n_estimators: int = 100
    max_samples: int = 256
    psi: int = 256
    contamination: float = 0.03
    random_state: int = 42
    threshold: float = 0.5
    explained_variance: tuple[float, ...] = ()
    trained_at: dt.datetime | None = None

    @property
    def c_psi(self) -> float:
        return average_path_length(self.psi)

    def features_rows(self) -> list[tuple]:
        return [
            (i, f, self.medians[i], self.means[i], self.scales[i], self.pca_means[i], list(self.loadings[i]))
            for i, f in enumerate(self.features)
        ]

    def params_row(self) -> tuple:
        return (
            self.model_id,
            self.n_estimators,
            self.max_samples,
            self.psi,
            self.contamination,
            self.random_state,
            self.threshold,
            list(self.explained_variance),
            self.trained_at,
        )


def features_frame(spark: SparkSession, model: DetectorModel) -> DataFrame:
    return spark.createDataFrame(model.features_rows(), FEATURES_SCHEMA)


def nodes_frame(spark: SparkSession, model: DetectorModel) -> DataFrame:
    return spark.createDataFrame(model.forest.rows(), NODES_SCHEMA)


def params_frame(spark: SparkSession, model: DetectorModel) -> DataFrame:
    return spark.createDataFrame([model.params_row()], PARAMS_SCHEMA)


def model_from_frames(features: DataFrame, nodes: DataFrame, params: DataFrame) -> DetectorModel:
    """Collect the three model tables into a model, after checking their sizes."""
    prow = params.collect()
    if len(prow) != 1:
        raise ValueError(f"model parameters must be one row, found {len(prow)}")
    p = prow[0].asDict()
    bound = int(p["n_estimators"]) * (2 * max(int(p["psi"]), 2) - 1)
    frows = features.orderBy("position").collect()
    n_nodes = nodes.count()
    if n_nodes > bound:
        raise ValueError(f"model has {n_nodes} tree nodes, more than its parameters allow ({bound})")
    nrows = nodes.select("tree_id", "node_id", "feature", "cut", "size").collect()
    forest = Forest.from_rows(
        [r[0] for r in nrows], [r[1] for r in nrows], [r[2] for r in nrows], [r[3] for r in nrows], [r[4] for r in nrows]
    )
    if forest.n_trees != int(p["n_estimators"]):
        raise ValueError(f"model declares {p['n_estimators']} trees but its nodes hold {forest.n_trees}")
    return DetectorModel(
        model_id=p["model_id"],
        features=tuple(r["feature"] for r in frows),
        medians=tuple(float(r["median"]) for r in frows),
        means=tuple(float(r["mean"]) for r in frows),
        scales=tuple(float(r["scale"]) for r in frows),
        pca_means=tuple(float(r["pca_mean"]) for r in frows),
        loadings=tuple(tuple(float(v) for v in r["loadings"]) for r in frows),
        forest=forest,
        n_estimators=int(p["n_estimators"]),
        max_samples=int(p["max_samples"]),
        psi=int(p["psi"]),
        contamination=float(p["contamination"]),
        random_state=int(p["random_state"]),
        threshold=float(p["threshold"]),
        explained_variance=tuple(float(v) for v in p["explained_variance"]),
        trained_at=p["trained_at"],
    )


def load_model(spark: SparkSession, model_dir: str) -> DetectorModel:
    """Load a model folder holding model_features, model_nodes and model_params."""
    base = model_dir.rstrip("/")
    return model_from_frames(
        spark.read.parquet(f"{base}/model_features.parquet"),
        spark.read.parquet(f"{base}/model_nodes.parquet"),
        spark.read.parquet(f"{base}/model_params.parquet"),
    )


def save_model(spark: SparkSession, model: DetectorModel, model_dir: str) -> str:
    """Write the three model tables to `model_dir`, which must not hold a model yet."""
    base = model_dir.rstrip("/")
    features_frame(spark, model).coalesce(1).write.parquet(f"{base}/model_features.parquet")
    nodes_frame(spark, model).coalesce(1).write.parquet(f"{base}/model_nodes.parquet")
    params_frame(spark, model).coalesce(1).write.parquet(f"{base}/model_params.parquet")
    return base


def describe_model(spark: SparkSession, model: DetectorModel) -> DataFrame:
    """The model page: four parameters numbered 1-4, then the features numbered from 1."""
    rows = [
        ("parameter", 1, "n_estimators", str(model.n_estimators)),
        ("parameter", 2, "contamination", repr(float(model.contamination))),
        ("parameter", 3, "max_samples", str(model.max_samples)),
        ("parameter", 4, "random_state", str(model.random_state)),
    ]
    rows += [("feature", i + 1, f, None) for i, f in enumerate(model.features)]
    schema = "kind string, number int, name string, value string"
    return spark.createDataFrame(rows, schema)


def explained_variance_table(params: DataFrame) -> DataFrame:
    """Explained variance ratio per principal component and cumulated, from model_params."""
    exploded = params.select("explained_variance", F.posexplode("explained_variance").alias("pos", "ratio"))
    return exploded.select(
        (F.col("pos") + 1).cast("int").alias("component"),
        F.col("ratio"),
        F.aggregate(
            F.slice("explained_variance", F.lit(1), F.col("pos") + 1), F.lit(0.0), lambda acc, x: acc + x
        ).alias("cumulative"),
    )
