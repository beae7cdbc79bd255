"""Choice among classifiers of any kind by a cross-validated score over given folds."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .classifier import LABEL, _side_by_side


class Candidate(NamedTuple):
    """A kind of model, the setting that tells it from others of its kind, and everything that is fitted for it."""

    model: str
    setting: float
    pipeline: Pipeline


class SearchResult(NamedTuple):
    """One row per candidate with its scores, and the best candidate fitted to all rows (None if no fold had a score)."""

    scores: DataFrame
    model: PipelineModel | None


def subscriber_candidates(features: Sequence[str], penalties: Sequence[float] = (0.01, 0.1, 1.0), depths: Sequence[int] = (3, 6),
                          trees: int = 100, seed: int = 27) -> list[Candidate]:
    """Logistic regressions on standardized features, by L2 penalty, and random forests, by depth."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True)
    linear = [Candidate("logistic", float(p), Pipeline(stages=[assembler, scaler, LogisticRegression(
        featuresCol="_features", labelCol=LABEL, regParam=p, elasticNetParam=0.0, standardization=False)])) for p in penalties]
    return linear + [Candidate("forest", float(d), Pipeline(stages=[assembler, RandomForestClassifier(
        featuresCol="_raw", labelCol=LABEL, numTrees=trees, maxDepth=d, seed=seed)])) for d in depths]


def search_models(rows: DataFrame, candidates: Sequence[Candidate], evaluator: Evaluator | None = None, parallelism: int = 8) -> SearchResult:
    """Score each candidate on each held-out fold, and fit the best one to all rows.

    ``rows`` holds the features, the label, and ``repeat`` and ``fold``: each row once for each repeat. A candidate is fitted,
    scaling included, on the other folds of the repeat. A fold has no score if either part lacks one of the two
    labels. Ties go to the first candidate. The default score is the exact area under the ROC curve.
    """
    spark = rows.sparkSession
    evaluator = evaluator or BinaryClassificationEvaluator(labelCol=LABEL, metricName="areaUnderROC", numBins=0)
    rows = rows.cache()
    counts = {(r["repeat"], r["fold"]): (r["bad"], r["good"]) for r in rows.groupBy("repeat", "fold").agg(
        F.count_if(F.col(LABEL) == 0).alias("bad"), F.count_if(F.col(LABEL) == 1).alias("good")).collect()}
    totals = {repeat: [sum(c[i] for (r, _), c in counts.items() if r == repeat) for i in (0, 1)] for repeat, _ in counts}
    scored = [key for key, own in sorted(counts.items()) if all(own) and all(t > o for t, o in zip(totals[key[0]], own))]

    def task(candidate: Candidate, repeat: int, fold: int):
        def run() -> float:
            part = rows.where(F.col("repeat") == repeat)
            return evaluator.evaluate(candidate.pipeline.fit(part.where(F.col("fold") != fold)).transform(part.where(F.col("fold") == fold)))
        return run

    found = _side_by_side(spark, [task(c, *key) for c in candidates for key in scored], parallelism) if scored else []
    parts = [found[i * len(scored):(i + 1) * len(scored)] for i in range(len(candidates))]
    means = [fmean(part) if part else None for part in parts]
    sign = 1 if evaluator.isLargerBetter() else -1
    best = max(range(len(candidates)), key=lambda i: sign * means[i]) if scored else None
    table = [(c.model, c.setting, len(counts), mean, pstdev(part) if part else None, i == best)
             for i, (c, part, mean) in enumerate(zip(candidates, parts, means))]
    model = None if best is None else candidates[best].pipeline.fit(rows.where(F.col("repeat") == scored[0][0]))
    rows.unpersist()
    return SearchResult(spark.createDataFrame(table, "model string, setting double, folds bigint, mean_score double, std_score double, best boolean"), model)
