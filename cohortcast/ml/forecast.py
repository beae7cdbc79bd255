"""Category trend, pooled residual model and store-level correction.

Forecast = per-category straight-line trend + one residual model shared by all
categories (the "hybrid"); store forecast = category forecast - a store-level
model of how each store departs from its category (the "hierarchy").

* The trend is fitted per category with the ``regr_slope`` / ``regr_intercept``
  aggregates: one grouped pass, no per-series loop, and the coefficient table has
  one row per category.
* The residual and store models are any MLlib regressor; boosted trees by
  default. ``GroupMeanRegressor``-style variants (mean residual per category and
  weekday, per store) give exact, checkable stand-ins.
* Fitted models are plain ``PipelineModel`` objects and the coefficient table a
  DataFrame, so both persist with the standard writers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.panel import CALENDAR_COLUMNS

RESIDUAL_FEATURES = ["onpromotion", *CALENDAR_COLUMNS, "sku_category", "sale_amount"]
STORE_FEATURES = ["geo_code", "province_code", "type_code", "group", "sku_category", "onpromotion",
                  *CALENDAR_COLUMNS]


def fit_trend(design: DataFrame, train_end: dt.date) -> DataFrame:
    """Least-squares line per category on training rows with sales.

    With a single distinct trend value the slope is 0 and the intercept the mean.
    """
    train = design.where((F.col("date") <= F.lit(train_end)) & F.col("sales").isNotNull())
    x, y = F.col("trend").cast("double"), F.col("sales")
    return train.groupBy("sku_category").agg(
        F.var_pop(x).alias("_vx"), F.regr_slope(y, x).alias("_s"),
        F.regr_intercept(y, x).alias("_i"), F.avg(y).alias("_m")).select(
        "sku_category",
        F.when(F.col("_vx") > 0, F.col("_i")).otherwise(F.col("_m")).alias("intercept"),
        F.when(F.col("_vx") > 0, F.col("_s")).otherwise(F.lit(0.0)).alias("slope"))


def apply_trend(rows: DataFrame, coefs: DataFrame) -> DataFrame:
    """Attach intercept, slope and ``fitted`` to rows of categories with a fit."""
    c = coefs
    return rows.join(c, "sku_category").withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col("trend"))


def trend_fit(design: DataFrame, train_end: dt.date) -> DataFrame:
    """Fitted trend and residual for every design row of categories with a fit."""
    fitted = apply_trend(design, fit_trend(design, train_end))
    return fitted.select("sku_category", "date", "trend", "sales", "intercept", "slope", "fitted",
                         (F.col("sales") - F.col("fitted")).alias("residual"))


def _split(train_end: dt.date, future: bool = False):
    if future:
        return F.lit("future")
    return F.when(F.col("date") <= F.lit(train_end), F.lit("train")).otherwise(F.lit("val"))


def group_mean_hybrid(fit: DataFrame, future: DataFrame, train_end: dt.date) -> DataFrame:
    """Trend plus the mean training residual of the category and weekday."""
    coefs = fit.select("sku_category", "intercept", "slope").distinct()
    hist = fit.select("sku_category", "date", "trend", "residual") \
        .withColumn("day_of_week", F.weekday("date") + 1)
    means = (hist.where((F.col("date") <= F.lit(train_end)) & F.col("residual").isNotNull())
             .groupBy("sku_category", "day_of_week").agg(F.avg("residual").alias("_r")))
    fut = apply_trend(future.select("sku_category", "date", "trend", "day_of_week"), coefs)
    rows = (hist.join(coefs, "sku_category")
            .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("trend"))
            .select("sku_category", "date", "day_of_week", "fitted", _split(train_end).alias("split"))
            .unionByName(fut.select("sku_category", "date", "day_of_week", "fitted",
                                    _split(train_end, True).alias("split"))))
    out = rows.join(means, ["sku_category", "day_of_week"], "left")
    return out.select("sku_category", "date", "split", F.col("fitted").alias("trend_part"),
                      F.coalesce(F.col("_r"), F.lit(0.0)).alias("residual_part"),
                      (F.col("fitted") + F.coalesce(F.col("_r"), F.lit(0.0))).alias("forecast"))


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    """Impute missing feature values with -1 so trees see a distinct bucket."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"_f_{c}")
                            for c in features])


def regressor_pipeline(features: list[str], label: str, max_iter: int = 60, max_depth: int = 5,
                       step: float = 0.1, seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="_pred",
                       maxIter=max_iter, maxDepth=max_depth, stepSize=step, seed=seed, maxBins=64)
    return Pipeline(stages=[assembler, gbt])


@dataclass
class HybridForecast:
    coefs: DataFrame
    residual_model: PipelineModel
    forecasts: DataFrame


def fit_hybrid(train_design: DataFrame, future: DataFrame, train_end: dt.date,
               pipeline: Pipeline | None = None) -> HybridForecast:
    """Trend per category plus one pooled residual regressor; forecasts for both designs."""
    fit = trend_fit(train_design, train_end)
    coefs = fit_trend(train_design, train_end)
    hist = train_design.join(fit.select("sku_category", "date", "fitted", "residual"), ["sku_category", "date"])
    train_rows = _assembled(hist.where((F.col("date") <= F.lit(train_end)) & F.col("residual").isNotNull()),
                            RESIDUAL_FEATURES)
    pipeline = pipeline or regressor_pipeline(RESIDUAL_FEATURES, "residual")
    model = pipeline.fit(train_rows)
    cols = ["sku_category", "date", "fitted"] + [c for c in RESIDUAL_FEATURES if c != "sku_category"]
    hist_rows = hist.select(*cols).withColumn("split", _split(train_end))
    fut_rows = apply_trend(future, coefs).select(*cols).withColumn("split", F.lit("future"))
    scored = model.transform(_assembled(hist_rows.unionByName(fut_rows), RESIDUAL_FEATURES))
    forecasts = scored.select("sku_category", "date", "split", F.col("fitted").alias("trend_part"),
                              F.col("_pred").alias("residual_part"),
                              (F.col("fitted") + F.col("_pred")).alias("forecast"))
    return HybridForecast(coefs, model, forecasts)


def store_residuals(kept: DataFrame, fit: DataFrame, train_end: dt.date, *others: Column) -> DataFrame:
    """Category in-sample fit minus each store's own sales, on training dates; ``others`` are kept too."""
    hist = kept.where(F.col("date") <= F.lit(train_end))
    f = fit.select("sku_category", "date", F.col("fitted").alias("category_fit"))
    return hist.join(F.broadcast(f), ["sku_category", "date"]).select(
        "row_id", "store_id", "sku_category", "date", "sales", "category_fit",
        (F.col("category_fit") - F.col("sales")).alias("residual"), *others)


def store_forecast_keys(kept: DataFrame, kept_future: DataFrame, train_end: dt.date) -> DataFrame:
    """Distinct (store, category, date) of later history (val) and of forecast rows (future)."""
    val = (kept.where(F.col("date") > F.lit(train_end)).select("store_id", "sku_category", "date")
           .distinct().withColumn("split", F.lit("val")))
    fut = kept_future.select("store_id", "sku_category", "date").distinct().withColumn("split", F.lit("future"))
    return val.unionByName(fut)


def group_mean_hierarchy(category_forecast: DataFrame, residuals: DataFrame, keys: DataFrame) -> DataFrame:
    """Category forecast minus the store's mean training residual (0 when none)."""
    store_res = (residuals.where(F.col("residual").isNotNull())
                 .groupBy("store_id", "sku_category").agg(F.avg("residual").alias("_r")))
    cat = category_forecast.select("sku_category", "date", F.col("forecast").alias("_cat"))
    out = (keys.join(store_res, ["store_id", "sku_category"], "left")
           .join(cat, ["sku_category", "date"], "left"))
    r = F.coalesce(F.col("_r"), F.lit(0.0))
    return out.select("store_id", "sku_category", "date", "split", r.alias("store_residual"),
                      (F.col("_cat") - r).alias("forecast"))


@dataclass
class HierarchyForecast:
    hybrid: HybridForecast
    store_model: PipelineModel
    forecasts: DataFrame


def fit_hierarchy(hybrid: HybridForecast, residuals_with_features: DataFrame, keys_with_features: DataFrame,
                  pipeline: Pipeline | None = None) -> HierarchyForecast:
    """Store-level residual regressor; store forecast = category forecast - predicted residual."""
    train_rows = _assembled(residuals_with_features.where(F.col("residual").isNotNull()), STORE_FEATURES)
    pipeline = pipeline or regressor_pipeline(STORE_FEATURES, "residual")
    model = pipeline.fit(train_rows)
    scored = model.transform(_assembled(keys_with_features, STORE_FEATURES))
    cat = hybrid.forecasts.select("sku_category", "date", F.col("forecast").alias("_cat"))
    out = scored.join(F.broadcast(cat), ["sku_category", "date"], "left")
    return HierarchyForecast(hybrid, model, out.select(
        "store_id", "sku_category", "date", "split", (F.col("_cat") - F.col("_pred")).alias("forecast")))
