"""Exact, linearly interpolated quantiles without buffering a whole group in one task.

Spark's ``percentile`` keeps every value of a group in memory on one task, which
breaks when one group (a class of users, a hot key) holds a large share of the
rows. ``exact_quantiles`` instead:

1. collapses values to ``(group, value) -> count`` with partial aggregation, so
   heavily repeated values cost one row;
2. brackets each target rank with ``percentile_approx`` (rank error at most
   ``n / accuracy``) plus a safety margin, and counts values below the bracket;
3. sorts only the distinct values inside each bracket (a few thousandths of the
   group) in a window partitioned by group and probability;
4. reads the two order statistics around ``p * (n - 1)`` from cumulative counts
   and interpolates between them, as NumPy's default ``linear`` method does.

Groups with at most ``4 * accuracy`` values skip the bracket, since they are small
enough to sort whole. When a caller knows each group has few *distinct* values
(integer seconds in a day, for example) it can pass pre-counted rows with
``weight_col`` and ``bracket=False``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, run_dir

DEFAULT_ACCURACY = 10000
_MARGIN = 3.0


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], weight_col: str | None = None,
                    bracket: bool = True, accuracy: int = DEFAULT_ACCURACY,
                    materialize: bool = True) -> DataFrame:
    """One row per group: ``n`` (total weight) and ``q_0 .. q_{k-1}`` for ``probs``.

    Null values are ignored. Groups without values are absent. The input is read
    several times, so it is checkpointed first unless ``materialize`` is false
    (for inputs that are already materialised).
    """
    group_cols = list(group_cols)
    probs = [float(p) for p in probs]
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    vals = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v"), w.alias("_w"))
            .where(F.col("_v").isNotNull() & (F.col("_w") > 0)))
    if materialize:
        vals = cut_lineage(vals)
    counted = vals.groupBy(*group_cols, "_v").agg(F.sum("_w").alias("_c"))

    eps = _MARGIN / accuracy
    if bracket and weight_col is None:
        edge_probs = []
        for p in probs:
            edge_probs += [max(0.0, p - eps), min(1.0, p + eps)]
        stats = vals.groupBy(*group_cols).agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_v", F.array(*[F.lit(x) for x in edge_probs]), accuracy).alias("_edges"))
        small = F.col("_n") <= F.lit(4 * accuracy)
        lo = [F.when(small, F.lit(float("-inf"))).otherwise(F.col("_edges")[2 * k]) for k in range(len(probs))]
        hi = [F.when(small, F.lit(float("inf"))).otherwise(F.col("_edges")[2 * k + 1]) for k in range(len(probs))]
    else:
        stats = counted.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
        lo = [F.lit(float("-inf")) for _ in probs]
        hi = [F.lit(float("inf")) for _ in probs]

    targets = stats.select(*group_cols, "_n", F.inline(F.array(*[
        F.struct(F.lit(k).alias("_pi"), F.lit(p).alias("_p"), lo[k].alias("_lo"), hi[k].alias("_hi"))
        for k, p in enumerate(probs)])))
    pos = F.col("_p") * (F.col("_n") - 1)
    targets = (targets
               .withColumn("_i", F.floor(pos).cast("long"))
               .withColumn("_frac", pos - F.floor(pos))
               .withColumn("_j", F.least(F.col("_i") + 1, F.col("_n") - 1)))
    if bracket and weight_col is None:
        # Written out, so that the planner knows their size: where the groups are few, their ranks go to
        # the values, which then aren't gathered on one task per group.
        path = run_dir(df.sparkSession, "target_ranks")
        targets.write.parquet(path)
        targets = df.sparkSession.read.schema(targets.schema).parquet(path)

    joined = counted.join(targets, group_cols)
    below = (joined.where(F.col("_v") < F.col("_lo"))
             .groupBy(*group_cols, "_pi").agg(F.sum("_c").alias("_below")))
    inside = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    order = Window.partitionBy(*group_cols, "_pi").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = (inside.join(below, group_cols + ["_pi"], "left")
              .withColumn("_end", F.coalesce(F.col("_below"), F.lit(0)) + F.sum("_c").over(order)))
    picked = inside.groupBy(*group_cols, "_pi").agg(
        F.first("_n").alias("_n"),
        F.first("_frac").alias("_frac"),
        F.min(F.when(F.col("_end") > F.col("_i"), F.col("_v"))).alias("_xi"),
        F.min(F.when(F.col("_end") > F.col("_j"), F.col("_v"))).alias("_xj"))
    picked = picked.withColumn(
        "_q", F.when((F.col("_frac") == 0) | (F.col("_xi") == F.col("_xj")), F.col("_xi"))
        .otherwise(F.col("_xi") + F.col("_frac") * (F.col("_xj") - F.col("_xi"))))
    return picked.groupBy(*group_cols).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_pi") == k, F.col("_q"))).alias(f"q_{k}") for k in range(len(probs))])
