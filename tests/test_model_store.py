"""The model as tables: a round trip is exact, damaged nodes included; the model page lists it.

The small model is made up for the tests.
"""

from pyspark.sql import functions as F

from sensorlens.plans.model import models_equal
from sensorlens.sources import model_store
from sensorlens.sources.model_store import DetectorModel, Forest


def small_model() -> DetectorModel:
    # Node 0 splits with a null cut; node 2 is a leaf that still carries a cut (as damaged tables can).
    rows = [(0, 0, 1, None, 10), (0, 1, None, None, 4), (0, 2, None, 0.25, 6), (1, 0, None, None, 10)]
    return DetectorModel(
        model_id="m1", features=("co", "nox"), medians=(0.7, 80.0), means=(0.9, 100.0), scales=(0.7, 80.0),
        pca_means=(0.0, 0.0), loadings=((0.7, 0.7), (0.7, -0.7)), forest=Forest.from_rows(*zip(*rows)),
        n_estimators=2, max_samples=10, psi=10, contamination=0.03, random_state=42, threshold=0.55,
        explained_variance=(0.8, 0.2),
    )


def test_round_trip_is_exact(spark, scratch):
    model = small_model()
    folder = model_store.save_model(spark, model, str(scratch / "model"))
    back = model_store.load_model(spark, folder)
    assert models_equal(model, back)
    nodes = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/model_nodes.parquet").collect())
    assert nodes == [(0, 0, 1, None, 10), (0, 1, None, None, 4), (0, 2, None, 0.25, 6), (1, 0, None, None, 10)]


def test_describe_model(spark):
    rows = [tuple(r) for r in model_store.describe_model(spark, small_model()).collect()]
    assert rows == [
        ("parameter", 1, "n_estimators", "2"), ("parameter", 2, "contamination", "0.03"),
        ("parameter", 3, "max_samples", "10"), ("parameter", 4, "random_state", "42"),
        ("feature", 1, "co", None), ("feature", 2, "nox", None),
    ]


def test_oversized_forest_is_refused(spark):
    model = small_model()
    params = model_store.params_frame(spark, model).withColumn("n_estimators", F.lit(1))
    try:
        model_store.model_from_frames(model_store.features_frame(spark, model), model_store.nodes_frame(spark, model), params)
    except ValueError as e:
        assert "nodes" in str(e) or "trees" in str(e)
    else:
        raise AssertionError("a forest with more nodes than its parameters allow must be refused")
