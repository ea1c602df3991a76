"""Which sensors made a reading anomalous.

Each node of an isolation tree has an expected path length: for a leaf the length it is
credited with, for any other node the mean over the training rows below it. A step from a
node to its child changes what is expected, and the change is put down to the sensor that
the node asks about. Summed over a reading's walk through all trees, that is how much shorter
each sensor made its path: a faulty sensor stands alone, polluted air shows in several.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.detector import with_z
from sensorlens.schema import LINE_KEY
from sensorlens.sources.model_store import DetectorModel, Forest

#: Readings walked at once, so that the arrays of readings x trees stay small.
CHUNK = 1024


def expected_paths(forest: Forest) -> np.ndarray:
    """Expected path length at each node, indexed [tree, node]."""
    expected = forest.leaf_path()
    for node in range((forest.feature.shape[1] - 2) // 2, -1, -1):
        below = [2 * node + 1, 2 * node + 2]
        sizes = forest.size[:, below].astype(float)
        sizes[sizes.sum(axis=1) == 0] = 1.0
        mean = (sizes * expected[:, below]).sum(axis=1) / sizes.sum(axis=1)
        expected[:, node] = np.where(forest.feature[:, node] >= 0, mean, expected[:, node])
    return expected


def path_saved(Z: np.ndarray, feature: np.ndarray, cut: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Mean over trees of the path length that each feature saves each row of Z (rows x features)."""
    n, d = Z.shape
    trees, rows = np.arange(feature.shape[0]), np.arange(n)[:, None]
    at = np.zeros((n, len(trees)), np.int64)
    saved = np.zeros(n * d)
    while True:
        asked = feature[trees, at]
        going = asked >= 0
        if not going.any():
            return saved.reshape(n, d) / len(trees)
        right = ~(Z[rows, np.maximum(asked, 0)] <= cut[trees, at])
        onward = np.where(going, 2 * at + 1 + right, at)
        gain = (expected[trees, at] - expected[trees, onward])[going]
        saved += np.bincount((rows * d + asked)[going], weights=gain, minlength=n * d)
        at = onward


def anomaly_causes(scored: DataFrame, model: DetectorModel, key_cols: Sequence[str] = LINE_KEY) -> DataFrame:
    """(key, feature, value, path_saved, cause_rank) per flagged reading and model feature.

    The shares of a reading add up to the mean expected path of the trees minus its own mean
    path. Rank 1 saved most; of equal shares the earlier feature counts first. A missing value
    is scored as the stored median and stays null here.
    """
    payload = scored.sparkSession.sparkContext.broadcast((model.forest.feature, model.forest.cut, expected_paths(model.forest)))

    @F.pandas_udf("array<double>")
    def shares(z: pd.DataFrame) -> pd.Series:
        values = z.to_numpy(np.float64)
        return pd.Series([row for i in range(0, len(values), CHUNK) for row in path_saved(values[i : i + CHUNK], *payload.value)])

    flagged = with_z(scored.where(F.col("is_anomaly") == 1), model)
    saved = flagged.select(*key_cols, *model.features, shares(F.struct(*[f"z_{f}" for f in model.features])).alias("saved"))

    def cause(position: int, feature: str):
        own = F.col("saved")[position]
        before = F.filter("saved", lambda x, i: (x > own) | ((x == own) & (i < position)))
        fields = {"feature": F.lit(feature), "value": F.col(feature), "path_saved": own, "cause_rank": F.size(before) + 1}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return saved.select(*key_cols, F.inline(F.array(*[cause(i, f) for i, f in enumerate(model.features)])))
