import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from carelake.plans import training as tr


@pytest.fixture(scope="module")
def parts(spark):
    """Two folds of made-up rows: few and many distinct values, mostly zeros, and a constant feature."""
    draw = random.Random(5)
    rows = []
    for i in range(600):
        x = [draw.randrange(6), draw.gauss(0, 1), float(draw.random() < 0.1), 3.0]
        rows.append((i % 3, float(draw.random() < (0.8 if x[0] + x[1] > 3 or x[2] else 0.2)), Vectors.dense(x)))
    data = spark.createDataFrame(rows, ["fold", "label", "features"]).persist()
    return [(data.where(F.col("fold") != k), data.where(F.col("fold") == k)) for k in range(2)]


def test_a_grid_with_other_parameters_is_searched_too(spark, parts):
    data = parts[0][0].withColumn("hadm_id", F.monotonically_increasing_id()).drop("fold")
    _, plain = tr.tune_boosted(data, {"maxIter": (2, 4), "maxDepth": (2,), "stepSize": (0.3,)})
    _, more = tr.tune_boosted(data, {"maxIter": (2, 4), "maxDepth": (2,), "stepSize": (0.3,), "minInstancesPerNode": (1,)})
    assert [f for _, f in plain] == pytest.approx([f for _, f in more])
