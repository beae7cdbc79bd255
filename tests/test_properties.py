"""Properties that must hold for any input: exactness, partition independence, laws."""

import math

import numpy as np
import pytest
from cohortcast.operators import evaluation as E
from cohortcast.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_ties_and_bracket(spark):
    rng = np.random.default_rng(0)
    big = rng.normal(size=50_000).round(3)  # many ties, and above the bracket threshold
    small = np.array([5.0, 1.0, 1.0, 2.0])
    rows = [("big", float(v)) for v in big] + [("small", float(v)) for v in small] + [("small", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=1000).collect()}
    for g, arr in (("big", big), ("small", small)):
        assert got[g].n == len(arr)
        for k, p in enumerate(probs):
            assert got[g][f"q_{k}"] == pytest.approx(float(np.quantile(arr, p)), abs=1e-12)


def test_quantiles_of_few_groups_do_not_gather_a_group_in_one_task(spark):
    df = spark.range(50_000).selectExpr("id % 2 AS g", "cast(id AS double) AS v")
    plan = exact_quantiles(df, ["g"], "v", [0.5], accuracy=1000)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin [g" in plan


def test_weighted_quantiles_equal_expanded_values(spark):
    df = spark.createDataFrame([("u", 0, 3), ("u", 10, 1), ("u", 40, 2)], "g string, v long, m long")
    got = exact_quantiles(df, ["g"], "v", [0.5], weight_col="m", bracket=False).first()
    assert got.q_0 == float(np.median([0, 0, 0, 10, 40, 40]))


def test_roc_laws_and_approximate_roc_bound(spark):
    rng = np.random.default_rng(2)
    y = (rng.random(4000) < 0.1).astype(int)
    s = np.clip(rng.normal(0.3 + 0.2 * y, 0.15), 0, 1).round(4)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, score double")
    roc = E.roc_curve(df).toPandas().sort_values("threshold", ascending=False)
    assert (np.diff(roc.tpr) >= 0).all() and (np.diff(roc.fpr) >= 0).all()
    assert roc.iloc[0].tpr == 0 and roc.iloc[-1].tpr == 1 and roc.iloc[-1].fpr == 1
    approx = E.approx_roc_curve(df).toPandas().sort_values("threshold", ascending=False)
    assert len(approx) <= 1001
    exact = {t: (tp, fp) for t, tp, fp in zip(roc.threshold, roc.tp, roc.fp)}
    for t, tp, fp in zip(approx.threshold, approx.tp, approx.fp):
        if t in exact:
            assert (tp, fp) == exact[t]
    assert approx.iloc[-1].tpr == 1 and approx.iloc[-1].fpr == 1
    pos, neg = int(y.sum()), int(len(y) - y.sum())
    lower = approx.threshold.to_numpy()[1:]
    for rates, cls, total in ((approx.tpr, 1, pos), (approx.fpr, 0, neg)):
        for jump, t in zip(np.diff(rates.to_numpy()), lower):
            if jump > 0.01 + 1e-12:
                # allowed only where one score value alone holds more than 1 % of the class
                assert int(((s == t) & (y == cls)).sum()) > 0.01 * total


def test_approximate_quartiles_rank_bound(spark):
    from cohortcast.operators.profiling import approx_quantiles_by_class

    rng = np.random.default_rng(5)
    vals = {0: rng.lognormal(size=20_000).round(2), 1: rng.normal(size=3_000)}
    rows = [("f", k, float(v)) for k, arr in vals.items() for v in arr]
    long = spark.createDataFrame(rows, "feature string, subscriber int, value double").repartition(5)
    got = {r.subscriber: r for r in approx_quantiles_by_class(long).collect()}
    for k, arr in vals.items():
        srt = np.sort(arr)
        n = len(arr)
        assert got[k].n == n
        for p, q in ((0.25, got[k].q25), (0.5, got[k].q50), (0.75, got[k].q75)):
            assert q in set(arr.tolist())
            lo, hi = np.searchsorted(srt, q, "left"), np.searchsorted(srt, q, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
