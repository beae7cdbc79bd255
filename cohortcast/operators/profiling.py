"""Profiles of the event log and the user feature table.

The tables behind the exploratory charts: class sizes, summary statistics per
class, correlations, box plots, histograms. Wide feature tables are unpivoted to
``(feature, class, value)`` so one grouped plan serves every feature; quantiles
use ``exact_quantiles`` (no whole class buffered in one task) or
``percentile_approx`` when an approximation with a rank-error bound is asked for.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, ship_by_value
from .quantiles import exact_quantiles

ship_by_value(sys.modules[__name__])

LABEL = "subscriber"

# Strict upper bounds of the outlier rule on user features.
OUTLIER_BOUNDS = {
    "total_usage_time": 8,
    "actions_count": 100,
    "delta_s_between_sessions_mean": 500,
    "delta_s_between_sessions_median": 500,
    "delta_s_between_sessions_std": 400,
    "action_per_session": 30,
    "normalize_usage_time": 250,
}


def long_features(df: DataFrame, features: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Unpivot ``features`` to (ids..., feature, value) with double values."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features])
    return cast.unpivot(list(ids), list(features), "feature", "value")


def class_populations(features: DataFrame, key: str = "id_for_vendor") -> DataFrame:
    """Each user tagged subscribers (label 1) or non_subscribers (label 0)."""
    pop = F.when(F.col(LABEL) == 1, F.lit("subscribers")).when(F.col(LABEL) == 0, F.lit("non_subscribers"))
    return features.select(key, F.col(LABEL).cast("int"), pop.alias("population"))


def class_ratio(features: DataFrame) -> DataFrame:
    """Positives over negatives (not over all users), and the same in percent."""
    c = features.agg(F.count_if(F.col(LABEL) == 1).alias("positives"),
                     F.count_if(F.col(LABEL) == 0).alias("negatives"))
    ratio = F.when(F.col("negatives") > 0, F.col("positives") / F.col("negatives"))
    return c.select("positives", "negatives", ratio.alias("ratio"), (ratio * 100.0).alias("ratio_pct"))


def outlier_rules(features: DataFrame, bounds: dict[str, float] | None = None) -> DataFrame:
    """Rows strictly below every bound; a null in a bounded column drops the row."""
    bounds = OUTLIER_BOUNDS if bounds is None else bounds
    cond = F.lit(True)
    for c, b in bounds.items():
        cond = cond & F.coalesce(F.col(c) < F.lit(b), F.lit(False))
    return features.where(cond)


def rows_with_nulls(df: DataFrame) -> DataFrame:
    """Rows where any column is null or a floating column is NaN."""
    cond = F.lit(False)
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = cond | c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
    return df.where(cond)


def busiest_key(df: DataFrame, key: str) -> DataFrame:
    """One-row frame with the key holding the most rows (ties to the smallest)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(key).asc()).limit(1).select(key))


def rows_for_key(df: DataFrame, key: str, value: str | None = None) -> DataFrame:
    """All rows whose ``key`` equals ``value`` exactly; by default the busiest key."""
    if value is not None:
        return df.where(F.col(key) == F.lit(value))
    return df.join(F.broadcast(busiest_key(df, key)), key, "left_semi")


def summary_by_class(long: DataFrame, group_col: str = LABEL) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per feature and class."""
    vals = cut_lineage(long.where(F.col("value").isNotNull()))
    basic = vals.groupBy("feature", group_col).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(vals, ["feature", group_col], "value", [0.25, 0.5, 0.75], materialize=False).select(
        "feature", group_col, F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    return basic.join(qs, ["feature", group_col]).select(
        "feature", group_col, "count", "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def _partial_moments(columns: list[str]):
    """Per partition: pairwise-complete n, sums, sums of squares and cross products."""

    def run(batches):
        k = len(columns)
        acc = {name: np.zeros((k, k)) for name in ("n", "sx", "sy", "sxx", "syy", "sxy")}
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            m = ~np.isnan(x)
            z = np.where(m, x, 0.0)
            mf = m.astype(float)
            acc["n"] += mf.T @ mf
            acc["sx"] += z.T @ mf
            acc["sy"] += mf.T @ z
            acc["sxx"] += (z * z).T @ mf
            acc["syy"] += mf.T @ (z * z)
            acc["sxy"] += z.T @ z
        a_idx, b_idx = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        out = {"a": np.array(columns)[a_idx.ravel()], "b": np.array(columns)[b_idx.ravel()]}
        out.update({name: v.ravel() for name, v in acc.items()})
        yield pd.DataFrame(out)

    return run


def feature_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows.

    Each partition reduces its rows to k x k moment matrices with NumPy (nulls
    masked out per pair); a grouped sum of those small matrices across partitions
    gives exact pairwise-complete moments. Columns are first moved by their means, so that
    large values with a small spread lose no digits. r is null when either side is constant
    on the shared rows or fewer than two remain.
    """
    columns = list(columns)
    x = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    means = x.agg(*[F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in columns]).first()
    x = x.select(*[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in columns])
    schema = "a string, b string, n double, sx double, sy double, sxx double, syy double, sxy double"
    parts = x.mapInPandas(_partial_moments(columns), schema)
    m = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    va = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vb = F.col("syy") - F.col("sy") * F.col("sy") / n
    tol = F.lit(1e-12)
    ok = (n >= 2) & (va > tol * F.col("sxx")) & (vb > tol * F.col("syy")) & (va > 0) & (vb > 0)
    r = F.when(F.col("a") == F.col("b"), F.when(ok, F.lit(1.0))).otherwise(F.when(ok, cov / F.sqrt(va * vb)))
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    return m.select("a", "b", r.alias("r"))


def box_stats(long: DataFrame, group_col: str = LABEL) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per feature for each class and all."""
    grp = F.when(F.col(group_col) == 1, F.lit("subscribers")) \
        .when(F.col(group_col) == 0, F.lit("non_subscribers"))
    vals = cut_lineage(long.where(F.col("value").isNotNull())
                       .select("feature", F.explode(F.array(grp, F.lit("all"))).alias("group"), "value")
                       .where(F.col("group").isNotNull()))
    qs = exact_quantiles(vals, ["feature", "group"], "value", [0.25, 0.5, 0.75], materialize=False).select(
        "feature", "group", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    fences = (qs.withColumn("iqr", F.col("q3") - F.col("q1"))
              .withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr"))
              .withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr")))
    v = F.col("value")
    # One row per feature and group: bounded by the feature list, safe to broadcast.
    stats = vals.join(F.broadcast(fences), ["feature", "group"]).groupBy("feature", "group").agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outliers"))
    return stats


def density_histogram(values: DataFrame, value_col: str, group_col: str = LABEL,
                      bins: int = 50, lower: float = 0.0, upper: float = 400.0) -> DataFrame:
    """Per class, ``bins`` equal bins on [lower, upper] (last bin closed), with density.

    Empty bins are included; density = count / (in-range values of the class x width).
    """
    width = (upper - lower) / bins
    v = F.col(value_col).cast("double")
    inr = values.where(v.isNotNull() & (v >= lower) & (v <= upper))
    b = F.least(F.floor((v - F.lit(lower)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = inr.groupBy(group_col, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    classes = values.select(group_col).distinct()
    spine = classes.select(group_col, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    totals = counts.groupBy(group_col).agg(F.sum("count").alias("_tot"))
    out = (spine.join(counts, [group_col, "bin"], "left").join(totals, group_col, "left")
           .fillna(0, ["count"]))
    return out.select(
        F.col(group_col).cast("int"), F.col("bin").cast("int"),
        (F.lit(lower) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lower) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.col("count").cast("long"),
        F.when(F.col("_tot") > 0, F.col("count") / (F.col("_tot") * F.lit(width))).alias("density"))


def one_row_summary(values: DataFrame, value_col: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of one column."""
    tagged = values.select(F.lit(0).alias("_g"), F.col(value_col).cast("double").alias("value"))
    basic = tagged.where(F.col("value").isNotNull()).groupBy("_g").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(tagged, ["_g"], "value", [0.25, 0.5, 0.75])
    spark = values.sparkSession
    anchor = spark.range(1).select(F.lit(0).alias("_g"))
    out = anchor.join(basic, "_g", "left").join(qs, "_g", "left")
    return out.select(
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"), "max")


def approx_quantiles_by_class(long: DataFrame, group_col: str = LABEL,
                              probs: Sequence[float] = (0.25, 0.5, 0.75),
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per feature and class; rank error at most n / accuracy."""
    vals = long.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", F.array(*[F.lit(p) for p in probs]), accuracy)
    return vals.groupBy("feature", group_col).agg(F.count("value").alias("n"), q.alias("_q")).select(
        "feature", F.col(group_col).cast("int"), "n",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
