"""The gradient-descent year model against Spark's own SGD trainer."""

import math
import warnings

import pytest

from cadenza.operators import regression
from cadenza.plans import catalogue_reports as reports


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fit_matches_spark_sgd_trainer(spark, request, which):
    mllib = pytest.importorskip("pyspark.mllib.regression")
    folder = request.getfixturevalue(which)
    examples = regression.usable_examples(reports.yearly_training_examples(spark, folder))
    ours = regression.fit_gd(examples)
    points = [mllib.LabeledPoint(r["label"], list(r["features"])) for r in examples.collect()]
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        model = mllib.LinearRegressionWithSGD.train(
            spark.sparkContext.parallelize(points, 2), iterations=20, step=3.33e-5,
            miniBatchFraction=1.0, intercept=True, convergenceTol=1e-3)
    theirs = list(model.weights) + [model.intercept]
    mine = ours.weights + [ours.intercept]
    for a, b in zip(mine, theirs):
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (mine, theirs)
