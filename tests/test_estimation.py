"""Estimates of the hydrocarbon analyser: better than the median, and never resting on a reading's own value."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.jobs import JOBS
from sensorlens.operators.estimation import estimate_sensor


def test_hidden_values_are_predicted_better_than_by_the_median(spark, data_root):
    rows = JOBS["detect_with_hydrocarbons"](spark, str(data_root / "sf0.01")).toPandas()
    measured = rows.dropna(subset=["nmhc"])
    assert len(measured) > 1000 and rows["nmhc_estimate"].notna().all()
    error = (measured["nmhc_estimate"] - measured["nmhc"]).abs().mean()
    assert error <= 0.6 * (measured["nmhc"].median() - measured["nmhc"]).abs().mean()
    assert 0 < rows["is_anomaly"].sum() <= math.ceil(0.03 * (len(rows) - 1))
    assert len(rows) == JOBS["clean_readings"](spark, str(data_root / "sf0.01")).count()


def made_up_readings(spark, n):
    return spark.range(n).selectExpr(
        "'a' AS source_file", "CAST(id AS INT) AS line_no", "if(id % 7 = 0, NULL, 1.0 * (id % 10)) AS x", "5.0 AS stuck",
        "if(id % 3 = 0, NULL, 2.0 * (id % 10) + 1) AS y",
    )


def test_estimates_do_not_depend_on_the_own_value(spark):
    readings = made_up_readings(spark, 300)
    before = {r.line_no: r.y_estimate for r in estimate_sensor(readings, "y", ["x", "stuck", "absent"]).collect()}
    errors = [abs(before[i] - (2 * (i % 10) + 1)) for i in range(300) if i % 7]
    assert len(before) == 300 and np.mean(errors) < 0.5
    for line in (4, 5, 299):
        changed = readings.withColumn("y", F.when(F.col("line_no") == line, F.lit(1e6)).otherwise(F.col("y")))
        after = {r.line_no: r.y_estimate for r in estimate_sensor(changed, "y", ["x", "stuck"]).collect()}
        assert after[line] == pytest.approx(before[line])


def test_few_measured_values(spark):
    for measured in ([1, 2], [4, 7], [0, 1, 2]):
        y = F.when(F.col("line_no").isin(measured), F.col("line_no") + 10.0)
        readings = made_up_readings(spark, 12).withColumn("y", y)
        found = {r.line_no: r.y_estimate for r in estimate_sensor(readings, "y", ["x"]).collect()}
        assert len(found) == 12 and all(v is not None and np.isfinite(v) for v in found.values())
    with pytest.raises(ValueError, match="y needs two"):
        estimate_sensor(made_up_readings(spark, 12).withColumn("y", F.when(F.col("line_no") == 3, 1.0)), "y", ["x"])
