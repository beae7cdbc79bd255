"""Per-series forecast error metrics and the seasonal-naive baseline.

``forecast_metrics`` computes nine error measures per series in one grouped
plan; medians use ``exact_quantiles`` over an unpivoted frame so all four
medians share one pass. A zero actual with a non-zero error makes the relative
error infinite (kept in the median); 0/0 is skipped; the std of relative errors
is null if any of them is infinite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles

METRIC_COLUMNS = ["n_pairs", "mse", "rmse", "mae", "median_absolute_error", "bias",
                  "median_sales_true", "median_sales_pred", "median_relative_error",
                  "std_relative_error", "sum_of_sales"]


def forecast_metrics(pairs: DataFrame, series_cols: Sequence[str] = ("sku_category",),
                     actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Nine error metrics per series, ordered by median relative error."""
    series_cols = list(series_cols)
    a, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    e = a - p
    ape = (F.when((a == 0) & (e == 0), F.lit(None).cast("double"))
           .when(a == 0, F.lit(float("inf")))
           .otherwise(F.abs(F.lit(100.0) * e / a)))
    base = pairs.where(a.isNotNull() & p.isNotNull()).select(
        *series_cols, a.alias("_a"), p.alias("_p"), e.alias("_e"), ape.alias("_ape"))
    basic = base.groupBy(*series_cols).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.avg(F.abs("_e")).alias("mae"),
        F.avg("_e").alias("bias"),
        F.sum("_a").alias("sum_of_sales"),
        F.count("_ape").alias("_n_ape"),
        F.count_if(F.col("_ape") == F.lit(float("inf"))).alias("_n_inf"),
        F.stddev_samp(F.when(F.col("_ape") < F.lit(float("inf")), F.col("_ape"))).alias("_std"))
    long = base.select(*series_cols, F.inline(F.array(
        F.struct(F.lit("abs_err").alias("_m"), F.abs("_e").alias("_v")),
        F.struct(F.lit("true").alias("_m"), F.col("_a").alias("_v")),
        F.struct(F.lit("pred").alias("_m"), F.col("_p").alias("_v")),
        F.struct(F.lit("ape").alias("_m"), F.col("_ape").alias("_v")))))
    med = exact_quantiles(long, series_cols + ["_m"], "_v", [0.5])
    meds = med.groupBy(*series_cols).agg(*[
        F.max(F.when(F.col("_m") == k, F.col("q_0"))).alias(name) for k, name in
        [("abs_err", "median_absolute_error"), ("true", "median_sales_true"),
         ("pred", "median_sales_pred"), ("ape", "median_relative_error")]])
    out = basic.join(meds, series_cols, "left").select(
        *series_cols, "n_pairs", "mse", F.sqrt("mse").alias("rmse"), "mae", "median_absolute_error",
        "bias", "median_sales_true", "median_sales_pred", "median_relative_error",
        F.when((F.col("_n_inf") == 0) & (F.col("_n_ape") >= 2), F.col("_std")).alias("std_relative_error"),
        "sum_of_sales")
    return out.orderBy(F.col("median_relative_error").asc_nulls_last(), *series_cols)


def seasonal_naive_pairs(panel: DataFrame, start: dt.date, end: dt.date, lag_days: int = 7,
                         value_col: str = "sales") -> DataFrame:
    """Pairs (actual, value ``lag_days`` earlier) per category and date in [start, end].

    The seasonal-naive forecast: a weekly series predicted by last week's value.
    """
    cur = panel.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))).select(
        "sku_category", "date", F.col(value_col).alias("actual"))
    prev = panel.select("sku_category", F.date_add("date", lag_days).alias("date"),
                        F.col(value_col).alias("predicted"))
    return (cur.join(prev, ["sku_category", "date"])
            .where(F.col("actual").isNotNull() & F.col("predicted").isNotNull()))
