"""Classifier evaluation on any frame with a 0/1 label and a score or prediction.

Counts come from single global aggregates of ``count_if`` (map-side partial
aggregation, no shuffle of rows). Curves pre-aggregate to one row per distinct
score and use ``running_totals`` so no window holds all scores in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ranking import running_totals

LABEL = "label"
SCORE = "score"
PREDICTION = "prediction"


def _safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def apply_threshold(scored: DataFrame, threshold: float, score_col: str = SCORE,
                    high_factor: float = 100.0) -> DataFrame:
    """0/1 predictions at ``threshold`` (inclusive) and at ``high_factor`` times it."""
    s = F.col(score_col)
    return (scored
            .withColumn(PREDICTION, (s >= F.lit(threshold)).cast("int"))
            .withColumn("prediction_high", (s >= F.lit(threshold * high_factor)).cast("int")))


def confusion_counts(pred: DataFrame, label_col: str = LABEL, pred_col: str = PREDICTION) -> DataFrame:
    """One row: tn, fp, fn, tp."""
    y, p = F.col(label_col), F.col(pred_col)
    return pred.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_matrix(pred: DataFrame, label_col: str = LABEL, pred_col: str = PREDICTION) -> DataFrame:
    """Four rows (actual, predicted, n, share of the actual class), zeros included."""
    c = confusion_counts(pred, label_col, pred_col)

    def cell(a: int, p: int, n: str, other: str) -> Column:
        total = F.col(n) + F.col(other)
        return F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("n"),
                        F.when(total > 0, F.col(n) / total).alias("share"))

    return c.select(F.inline(F.array(cell(0, 0, "tn", "fp"), cell(0, 1, "fp", "tn"),
                                     cell(1, 0, "fn", "tp"), cell(1, 1, "tp", "fn"))))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of label 1 (0 when undefined) to count columns."""
    p = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.withColumn("precision", p).withColumn("recall", r) \
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def classification_metrics(pred: DataFrame, label_col: str = LABEL, pred_col: str = PREDICTION) -> DataFrame:
    """One row: tp, fp, fn, precision, recall, f1."""
    return metrics_from_counts(confusion_counts(pred, label_col, pred_col)) \
        .select("tp", "fp", "fn", "precision", "recall", "f1")


def no_skill_metrics(labels: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Coin-flip baseline: precision = prevalence, recall = 0.5, their F1."""
    prevalence = F.coalesce(F.avg(F.col(label_col).cast("double")), F.lit(0.0))
    return labels.agg(prevalence.alias("precision")) \
        .withColumn("recall", F.lit(0.5)) \
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def split_metrics(pred: DataFrame, splits: Sequence[str] = ("train", "val"), split_col: str = "split",
                  label_col: str = LABEL, pred_col: str = PREDICTION, with_counts: bool = False) -> DataFrame:
    """Per split: model precision/recall/F1 and the split's no-skill baseline.

    Rows ``<split>`` and ``<split>_no_skill`` for every listed split, from one
    global aggregate; a split without rows yields zeros.
    """
    y, p, s = F.col(label_col), F.col(pred_col), F.col(split_col)
    aggs = []
    for name in splits:
        m = s == F.lit(name)
        aggs += [F.count_if(m & (y == 0) & (p == 0)).alias(f"{name}__tn"),
                 F.count_if(m & (y == 0) & (p == 1)).alias(f"{name}__fp"),
                 F.count_if(m & (y == 1) & (p == 0)).alias(f"{name}__fn"),
                 F.count_if(m & (y == 1) & (p == 1)).alias(f"{name}__tp")]
    c = pred.agg(*aggs)
    rows = []
    for name in splits:
        tn, fp, fn, tp = (F.col(f"{name}__{k}") for k in ("tn", "fp", "fn", "tp"))
        prec = _safe_ratio(tp, tp + fp)
        rec = _safe_ratio(tp, tp + fn)
        rows.append(F.struct(F.lit(name).alias("split"), prec.alias("precision"), rec.alias("recall"),
                             _f1(prec, rec).alias("f1"), tn.alias("tn"), fp.alias("fp"),
                             fn.alias("fn"), tp.alias("tp")))
        n = tn + fp + fn + tp
        prev = _safe_ratio(tp + fn, n)
        null = F.lit(None).cast("long")
        rows.append(F.struct(F.lit(f"{name}_no_skill").alias("split"), prev.alias("precision"),
                             F.lit(0.5).alias("recall"), _f1(prev, F.lit(0.5)).alias("f1"),
                             null.alias("tn"), null.alias("fp"), null.alias("fn"), null.alias("tp")))
    out = c.select(F.inline(F.array(*rows)))
    return out if with_counts else out.select("split", "precision", "recall", "f1")


def _score_counts(scored: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Class counts per distinct score, materialised once (curves read it several times)."""
    y = F.col(label_col)
    return cut_lineage(scored.where(F.col(score_col).isNotNull())
                       .groupBy(F.col(score_col).cast("double").alias("threshold"))
                       .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))


def _totals(counts: DataFrame) -> tuple[int, int, float | None]:
    r = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max("threshold").alias("mx")).first()
    return int(r["P"] or 0), int(r["N"] or 0), (None if r["mx"] is None else float(r["mx"]))


def class_totals(scored: DataFrame, label_col: str = LABEL, score_col: str = SCORE) -> tuple[int, int, float | None]:
    """(positives, negatives, maximum score) over rows with a score: three scalars."""
    y = F.col(label_col)
    r = scored.where(F.col(score_col).isNotNull()).agg(
        F.count_if(y == 1).alias("P"), F.count_if(y == 0).alias("N"),
        F.max(F.col(score_col).cast("double")).alias("mx")).first()
    return int(r["P"]), int(r["N"]), (None if r["mx"] is None else float(r["mx"]))


def _rate(count: Column, total: int) -> Column:
    return count / F.lit(float(total)) if total > 0 else F.lit(None).cast("double")


def _roc_points(scored: DataFrame, label_col: str, score_col: str):
    counts = _score_counts(scored, label_col, score_col)
    P, N, mx = _totals(counts)
    cum = running_totals(counts, "threshold", ["pos", "neg"])
    points = cum.select("threshold", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))
    spark = scored.sparkSession
    if mx is not None:
        origin = spark.createDataFrame([(mx + 1.0, 0, 0)], "threshold double, tp bigint, fp bigint")
        points = points.unionByName(origin)
    return points, P, N


def roc_curve(scored: DataFrame, label_col: str = LABEL, score_col: str = SCORE) -> DataFrame:
    """FPR and TPR at every distinct score (score >= threshold), plus the origin.

    The origin row has threshold = maximum score + 1 and rates 0. Users with equal
    scores enter together.
    """
    points, P, N = _roc_points(scored, label_col, score_col)
    return points.select(F.col("threshold").cast("double"), _rate(F.col("fp"), N).alias("fpr"),
                         _rate(F.col("tp"), P).alias("tpr"), "tp", "fp")


def best_gmean_threshold(roc: DataFrame, negatives: int) -> DataFrame:
    """The ROC row maximising sqrt(tpr * (1 - fpr)); ties to the highest threshold.

    Ranked on the exact integer product tp * (negatives - fp), so rates that
    differ only by rounding never decide the winner. A distributed top-1.
    """
    return (roc.withColumn("_key", F.col("tp") * (F.lit(negatives) - F.col("fp")))
            .withColumn("gmean", F.sqrt(F.col("tpr") * (F.lit(1.0) - F.col("fpr"))))
            .orderBy(F.col("_key").desc(), F.col("threshold").desc())
            .limit(1)
            .select("threshold", "fpr", "tpr", "gmean"))


def best_gmean_from_scores(scored: DataFrame, label_col: str = LABEL, score_col: str = SCORE) -> DataFrame:
    """``best_gmean_threshold`` of the ROC of ``scored``."""
    points, P, N = _roc_points(scored, label_col, score_col)
    roc = points.select(F.col("threshold").cast("double"), _rate(F.col("fp"), N).alias("fpr"),
                        _rate(F.col("tp"), P).alias("tpr"), "tp", "fp")
    return best_gmean_threshold(roc, N)


def error_tradeoff(roc: DataFrame) -> DataFrame:
    """FPR against FNR = 1 - TPR per threshold."""
    return roc.select("threshold", "fpr", (F.lit(1.0) - F.col("tpr")).alias("fnr"))


def precision_recall_curve(scored: DataFrame, label_col: str = LABEL, score_col: str = SCORE) -> DataFrame:
    """Precision and recall from the highest score down to the first full recall.

    Adds the end row (threshold null, precision 1, recall 0); ``baseline`` is the
    prevalence of label 1 on every row.
    """
    counts = _score_counts(scored, label_col, score_col)
    P, N, _ = _totals(counts)
    n = P + N
    baseline = F.lit(P / n) if n > 0 else F.lit(None).cast("double")
    cum = running_totals(counts, "threshold", ["pos", "neg"])
    stop = cum.where(F.col("cum_pos") >= F.lit(P)).agg(F.max("threshold").alias("t")).first()["t"]
    pts = cum if (stop is None or P == 0) else cum.where(F.col("threshold") >= F.lit(stop))
    pts = pts.select(F.col("threshold").cast("double"),
                     (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                     _rate(F.col("cum_pos"), P).alias("recall"), baseline.alias("baseline"))
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double") \
        .withColumn("baseline", baseline)
    return pts.unionByName(end)


def approx_roc_curve(scored: DataFrame, label_col: str = LABEL, score_col: str = SCORE,
                     step: float = 0.005, relative_error: float = 0.001) -> DataFrame:
    """ROC at a bounded set of thresholds, each row's counts exact.

    Thresholds are the minimum and maximum score and approximate quantiles of each
    class's scores every ``step`` (rank error ``relative_error``), so between two
    consecutive rows each rate rises by at most ``step + 2 * relative_error``
    unless one score value alone holds more. At most ``2 / step + 1`` thresholds.
    Scores are then placed between thresholds by binary search (``Bucketizer``)
    and counted per range; only the small per-range table is summed in order.
    """
    y = F.col(label_col)
    base = scored.where(F.col(score_col).isNotNull()).select(
        y.alias("_y"), F.col(score_col).cast("double").alias("_s"))
    probs = F.array(*[F.lit(round(k * step, 10)) for k in range(1, int(round(1 / step)))])
    acc = int(round(1 / relative_error))
    edges = base.agg(
        F.min("_s").alias("mn"), F.max("_s").alias("mx"),
        F.count_if(F.col("_y") == 1).alias("P"), F.count_if(F.col("_y") == 0).alias("N"),
        F.percentile_approx(F.when(F.col("_y") == 1, F.col("_s")), probs, acc).alias("qp"),
        F.percentile_approx(F.when(F.col("_y") == 0, F.col("_s")), probs, acc).alias("qn"),
    ).first()
    spark = scored.sparkSession
    schema = "threshold double, fpr double, tpr double, tp bigint, fp bigint"
    if edges["mn"] is None:
        return spark.createDataFrame([], schema)
    P, N = int(edges["P"]), int(edges["N"])
    cands = {float(edges["mn"]), float(edges["mx"])}
    for arr in (edges["qp"], edges["qn"]):
        cands.update(float(v) for v in (arr or []) if v is not None)
    thresholds = sorted(cands)
    bucketed = Bucketizer(splits=[float("-inf")] + thresholds + [float("inf")],
                          inputCol="_s", outputCol="_b").transform(base)
    counts = bucketed.groupBy("_b").agg(F.count_if(F.col("_y") == 1).alias("pos"),
                                        F.count_if(F.col("_y") == 0).alias("neg"))
    # Range b (1-based) holds scores in [threshold_b, threshold_{b+1}).
    spine = spark.createDataFrame([(float(i + 1), t) for i, t in enumerate(thresholds)],
                                  "_b double, threshold double")
    filled = spine.join(F.broadcast(counts), "_b", "left").fillna(0, ["pos", "neg"])
    top = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = filled.select("threshold", F.sum("pos").over(top).alias("tp"), F.sum("neg").over(top).alias("fp"))
    origin = spark.createDataFrame([(float(edges["mx"]) + 1.0, 0, 0)], "threshold double, tp bigint, fp bigint")
    return cum.unionByName(origin).select(
        "threshold", _rate(F.col("fp"), N).alias("fpr"), _rate(F.col("tp"), P).alias("tpr"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"))
