"""Sales-forecasting jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads ``store_sales``,
``store_sales_future`` and ``stores`` from that folder as needed, and returns a
DataFrame. Jobs that produce tables or models write them under a new run folder
inside the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml import forecast as FC
from ..ml import trends as TR
from ..ml.forecaster import CategoryForecaster, StoreForecaster
from ..operators import forecast_metrics as M
from ..operators import panel as PN
from ..operators import seasonality as SE
from ..session import cut_lineage, run_dir
from ..sources.sales import ingest_sales
from ..tables import read_table

TRAIN_END = dt.date(2017, 5, 31)
VAL_START = dt.date(2017, 6, 1)
BACKTEST_END = dt.date(2017, 8, 15)
OVERLAY_SERIES = 10


def _sales(spark, data_dir):
    return read_table(spark, data_dir, "store_sales")


def _future(spark, data_dir):
    return read_table(spark, data_dir, "store_sales_future")


def _stores(spark, data_dir):
    return read_table(spark, data_dir, "stores")


def _kept(spark, data_dir):
    sales = _sales(spark, data_dir)
    return PN.drop_zero_selling(sales, PN.zero_selling_pairs(sales))


def _kept_future(spark, data_dir):
    return PN.drop_zero_selling_future(_future(spark, data_dir), PN.zero_selling_pairs(_sales(spark, data_dir)))


def _panel(spark, data_dir):
    return PN.category_daily_panel(_kept(spark, data_dir))


def _tiers(spark, data_dir):
    return PN.category_sales_tiers(_kept(spark, data_dir))


def _design(spark, data_dir):
    return PN.training_design(_panel(spark, data_dir), _tiers(spark, data_dir))


def _future_design(spark, data_dir):
    train_dates = _kept(spark, data_dir).select("date").distinct().count()
    return PN.future_design(_kept_future(spark, data_dir), train_dates, _tiers(spark, data_dir))


def _trend_fit(spark, data_dir):
    return FC.trend_fit(_design(spark, data_dir), TRAIN_END)


def zero_selling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.zero_selling_pairs(_sales(spark, data_dir)).orderBy("sku_category", "store_id")


def store_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, repeated and faulty days of every store and category series, and its longest time without sales."""
    return PN.series_audit(_sales(spark, data_dir))


def drop_zero_selling(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir)


def drop_zero_selling_future(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept_future(spark, data_dir)


def category_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir)


def category_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.category_sales_wide(_panel(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    dates = _sales(spark, data_dir).select("date").unionByName(_future(spark, data_dir).select("date"))
    return PN.calendar_features(dates.where(F.col("date").isNotNull()))


def store_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return PN.store_feature_panel(_sales(spark, data_dir), _stores(spark, data_dir))


def category_sales_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiers(spark, data_dir)


def forecast_training_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return _design(spark, data_dir)


def forecast_future_design(spark: SparkSession, data_dir: str) -> DataFrame:
    return _future_design(spark, data_dir)


def sales_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = PN.temporal_split(_design(spark, data_dir), TRAIN_END, VAL_START)
    return split.select("sku_category", "date", "split", "sales", "trend")


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trend_fit(spark, data_dir)


def store_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.store_residuals(_kept(spark, data_dir), _trend_fit(spark, data_dir), TRAIN_END)


def group_mean_hybrid_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return FC.group_mean_hybrid(_trend_fit(spark, data_dir), _future_design(spark, data_dir), TRAIN_END)


def group_mean_hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = group_mean_hybrid_forecast(spark, data_dir)
    res = store_residuals(spark, data_dir)
    keys = FC.store_forecast_keys(_kept(spark, data_dir), _kept_future(spark, data_dir), TRAIN_END)
    return FC.group_mean_hierarchy(cat, res, keys)


def _hybrid(spark, data_dir):
    return FC.fit_hybrid(_design(spark, data_dir), _future_design(spark, data_dir), TRAIN_END)


def hybrid_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category trend plus a pooled boosted-tree residual model."""
    return _hybrid(spark, data_dir).forecasts


def _store_rows_with_features(spark, data_dir, hybrid):
    """Store residual training rows and forecast keys, both with store and calendar features."""
    kept, kept_future = _kept(spark, data_dir), _kept_future(spark, data_dir)
    dim = F.broadcast(PN.store_codes(_sales(spark, data_dir), _stores(spark, data_dir)))
    in_sample = hybrid.forecasts.where("split = 'train'").select("sku_category", "date", F.col("forecast").alias("fitted"))
    res = FC.store_residuals(kept, in_sample, TRAIN_END, F.col("onpromotion").cast("double").alias("onpromotion"))
    train = (res.join(dim, "store_id")
             .select("*", *PN.calendar_columns(F.col("date"))))
    key = ["store_id", "sku_category", "date"]
    val = (kept.where(F.col("date") > F.lit(TRAIN_END)).groupBy(*key)
           .agg(F.avg(F.col("onpromotion").cast("double")).alias("onpromotion")).withColumn("split", F.lit("val")))
    fut = (kept_future.groupBy(*key).agg(F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"))
           .withColumn("split", F.lit("future")))
    keys = (val.unionByName(fut).join(dim, "store_id", "left")
            .select("*", *PN.calendar_columns(F.col("date"))))
    return train, keys


def store_hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store forecasts = category forecast - store residual model; writes models and table."""
    out = run_dir(spark, "store_hierarchy_forecast")
    hybrid = _hybrid(spark, data_dir)
    train, keys = _store_rows_with_features(spark, data_dir, hybrid)
    result = FC.fit_hierarchy(hybrid, train, keys)
    hybrid.residual_model.write().overwrite().save(f"{out}/category_residual_model")
    hybrid.coefs.write.mode("overwrite").parquet(f"{out}/category_trend")
    result.store_model.write().overwrite().save(f"{out}/store_residual_model")
    result.forecasts.write.mode("overwrite").partitionBy("split").parquet(f"{out}/store_forecast")
    return spark.read.parquet(f"{out}/store_forecast").select(
        "store_id", "sku_category", "date", "split", "forecast")


def promotion_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store forecasts of the coming days with the planned promotions and with none, from one saved forecaster."""
    path = f"{run_dir(spark, 'promotion_what_if')}/forecaster"
    StoreForecaster.fit(_sales(spark, data_dir), _stores(spark, data_dir), TRAIN_END).save(path)
    forecaster = StoreForecaster.load(spark, path)
    rows = _kept_future(spark, data_dir)
    planned = forecaster.forecast(rows).withColumnRenamed("forecast", "forecast_planned")
    none = forecaster.forecast(rows.withColumn("onpromotion", F.lit(0))).withColumnRenamed("forecast", "forecast_none")
    key = ["store_id", "sku_category", "date"]
    return (rows.join(planned, key, "left").join(none, key, "left")
            .select("row_id", "date", "store_id", "sku_category", "onpromotion", "forecast_planned", "forecast_none",
                    (F.col("forecast_planned") - F.col("forecast_none")).alias("uplift")))


def store_level_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the store forecast and of the category forecast on each store's own later sales."""
    forecaster = StoreForecaster.fit(_sales(spark, data_dir), _stores(spark, data_dir), TRAIN_END)
    later = _kept(spark, data_dir).where(F.col("date") > F.lit(TRAIN_END))
    by_category = forecaster.category.forecast_history().select("sku_category", "date", F.col("forecast").alias("category"))
    by_store = forecaster.forecast(later, by_category.withColumnRenamed("category", "forecast")).withColumnRenamed("forecast", "store")
    pairs = (later.where("sales is not null").join(by_store, ["store_id", "sku_category", "date"]).join(by_category, ["sku_category", "date"])
             .where("store is not null and category is not null").withColumnRenamed("sales", "actual")
             .unpivot(["store_id", "sku_category", "actual"], ["store", "category"], "model", "predicted"))
    return M.forecast_metrics(cut_lineage(pairs), ["store_id", "sku_category", "model"])


def rolling_origin_backtest(spark: SparkSession, data_dir: str, windows: int = 6, days: int = 16) -> DataFrame:
    """Errors of the category forecaster and of last week's sales on past windows as long as the real forecast.

    Each window's forecaster learns from the sales up to its origin alone. The fits run side by side.
    """
    sales = _sales(spark, data_dir)

    def scored(k: int) -> DataFrame:
        origin = BACKTEST_END - dt.timedelta(days=days * k)
        history = sales.where(F.col("date") <= F.lit(origin))
        window = sales.where((F.col("date") > F.lit(origin)) & (F.col("date") <= F.lit(origin + dt.timedelta(days=days))))
        window = PN.drop_zero_selling_future(window, PN.zero_selling_pairs(history))
        forecaster = CategoryForecaster.fit(history, origin)
        actual = window.groupBy("sku_category", "date").agg(F.avg("sales").alias("actual"))
        weeks_back = F.ceil(F.datediff("date", F.lit(origin)) / 7) * 7
        naive = forecaster.panel.select("sku_category", F.col("date").alias("day"), F.col("sales").alias("naive"))
        pairs = (actual.join(forecaster.forecast(window).select("sku_category", "date", "forecast"), ["sku_category", "date"])
                 .withColumn("day", F.date_sub("date", weeks_back.cast("int"))).join(naive, ["sku_category", "day"])
                 .where("actual is not null and naive is not null and forecast is not null"))
        error = F.col("actual") - F.col("forecast")
        return cut_lineage(pairs.groupBy(F.lit(origin).alias("origin"), "sku_category").agg(
            F.count("*").alias("n_pairs"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
            F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae")))

    with ThreadPoolExecutor(windows) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(scored), range(1, windows + 1)))


def trend_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of straight and curved sales trends per category, and which one forecasts later months best."""
    return TR.compare_trend_orders(_design(spark, data_dir), TRAIN_END)


def _trend_pairs(spark, data_dir):
    fit = _trend_fit(spark, data_dir)
    return fit.where((F.col("date") >= F.lit(VAL_START)) & (F.col("date") <= F.lit(BACKTEST_END))
                     & F.col("sales").isNotNull()).select(
        "sku_category", "date", F.col("sales").alias("actual"), F.col("fitted").alias("predicted"))


def trend_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine error metrics of the trend-only forecast on the validation months."""
    return M.forecast_metrics(_trend_pairs(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine error metrics of the weekly seasonal-naive forecast over the backtest window."""
    pairs = M.seasonal_naive_pairs(_panel(spark, data_dir), VAL_START, BACKTEST_END)
    return M.forecast_metrics(pairs)


def forecast_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and forecast trend values for the ten smallest category codes."""
    fit = _trend_fit(spark, data_dir)
    first = fit.select("sku_category").distinct().orderBy("sku_category").limit(OVERLAY_SERIES)
    rows = fit.join(F.broadcast(first), "sku_category", "left_semi")
    train = F.col("date") <= F.lit(TRAIN_END)
    return rows.select("sku_category", "date", F.col("sales").alias("actual"),
                       F.when(train, F.col("fitted")).alias("fitted"),
                       F.when(~train, F.col("fitted")).alias("forecast"))


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.category_sales_totals(_sales(spark, data_dir))


def daily_calendar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.daily_calendar_profile(_panel(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.seasonal_profile(_panel(spark, data_dir))


def store_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.store_correlation(_sales(spark, data_dir))


def sales_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.periodogram(_panel(spark, data_dir))


def category_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.moving_average(_panel(spark, data_dir))


def store_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SE.store_attribute_counts(_stores(spark, data_dir))


def sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history, future and store tables with quarantine; returns the history."""
    out = run_dir(spark, "sales_ingest")
    result = ingest_sales(spark, _sales(spark, data_dir), _future(spark, data_dir),
                          _stores(spark, data_dir), out)
    return spark.read.parquet(result["history"])
