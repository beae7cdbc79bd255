"""Curves without scores, correlations of large values, and the search over model types."""

import numpy as np
import pytest
from cohortcast.operators import evaluation as E
from cohortcast.operators.profiling import feature_correlation


def test_curves_without_scores_are_empty(spark):
    scored = spark.createDataFrame([("a", 1, None)], f"id string, {E.LABEL} int, {E.SCORE} double")
    for rows in (scored, scored.limit(0)):
        assert E.roc_curve(rows).count() == 0
        assert E.error_tradeoff(E.roc_curve(rows)).count() == 0
        assert E.best_gmean_from_scores(rows).count() == 0
        assert E.precision_recall_curve(rows).where("threshold is not null").count() == 0


def test_correlation_of_large_values_with_a_small_spread(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=2000)
    values = np.stack([1e9 + x, -1e9 + 0.5 * x + rng.normal(size=2000), np.full(2000, 1e9 / 3)], axis=1)
    found = feature_correlation(spark.createDataFrame(values.tolist(), "a double, b double, c double"), ["a", "b", "c"])
    r = {(row.a, row.b): row.r for row in found.collect()}
    assert r["a", "b"] == pytest.approx(np.corrcoef(values.T[:2])[0, 1], abs=1e-6)
    assert r["a", "c"] is None and r["c", "c"] is None
