"""Forecasters that are fitted once, saved, and used again on new rows."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import panel as PN
from ..session import cut_lineage, read_text, write_text
from . import forecast as FC

STORE_KEY = ["store_id", "sku_category", "date"]


@dataclass
class CategoryForecaster:
    """Daily mean sales per category: a trend line each, and one model of what season and promotions add."""

    trend: DataFrame
    tiers: DataFrame
    model: PipelineModel
    train_dates: int
    panel: DataFrame | None = None
    design: DataFrame | None = None

    @classmethod
    def fit(cls, sales: DataFrame, train_end: dt.date, pipeline: Pipeline | None = None) -> CategoryForecaster:
        """Learn from store sales up to ``train_end``. Later rows only number the dates, for forecasts that come after them.

        ``sales`` has one row per store, category and day; pairs that never sold are left out.
        """
        kept = PN.drop_zero_selling(sales)
        panel, tiers = cut_lineage(PN.category_daily_panel(kept)), cut_lineage(PN.category_sales_tiers(kept))
        design = cut_lineage(PN.training_design(panel, tiers))
        trend = cut_lineage(FC.fit_trend(design, train_end))
        rows = FC.apply_trend(design, trend).withColumn("residual", F.col("sales") - F.col("fitted"))
        rows = rows.where((F.col("date") <= F.lit(train_end)) & F.col("residual").isNotNull())
        model = (pipeline or FC.regressor_pipeline(FC.RESIDUAL_FEATURES, "residual")).fit(FC._assembled(rows, FC.RESIDUAL_FEATURES))
        return cls(trend, tiers, model, panel.select("date").distinct().count(), panel, design)

    def _scored(self, design: DataFrame) -> DataFrame:
        rows = self.model.transform(FC._assembled(FC.apply_trend(design, self.trend), FC.RESIDUAL_FEATURES))
        return rows.select("sku_category", "date", F.col("fitted").alias("trend_part"), F.col("_pred").alias("residual_part"),
                           (F.col("fitted") + F.col("_pred")).alias("forecast"))

    def forecast(self, rows: DataFrame) -> DataFrame:
        """Forecast per category and date of ``rows``, which follow the training dates and hold each store's ``onpromotion``.

        Categories without a trend have no forecast.
        """
        return self._scored(PN.future_design(rows, self.train_dates, self.tiers))

    def forecast_history(self) -> DataFrame:
        """Forecast for every category and date that the forecaster was fitted with; not kept when it is saved."""
        if self.design is None:
            raise ValueError("a loaded forecaster has no history")
        return self._scored(self.design)

    def save(self, path: str) -> None:
        self.trend.write.parquet(f"{path}/trend")
        self.tiers.write.parquet(f"{path}/tiers")
        self.model.save(f"{path}/model")
        write_text(self.trend.sparkSession, f"{path}/settings.json", json.dumps({"train_dates": self.train_dates}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryForecaster:
        settings = json.loads(read_text(spark, f"{path}/settings.json"))
        return cls(spark.read.parquet(f"{path}/trend"), spark.read.parquet(f"{path}/tiers"), PipelineModel.load(f"{path}/model"), **settings)


@dataclass
class StoreForecaster:
    """Daily sales per store and category: the category's forecast less what a model says the store falls short of it."""

    category: CategoryForecaster
    stores: DataFrame
    model: PipelineModel

    @classmethod
    def fit(cls, sales: DataFrame, stores: DataFrame, train_end: dt.date, category_pipeline: Pipeline | None = None,
            store_pipeline: Pipeline | None = None) -> StoreForecaster:
        """Learn both levels from store sales up to ``train_end`` and the table of ``stores``."""
        category = CategoryForecaster.fit(sales, train_end, category_pipeline)
        codes = cut_lineage(PN.store_codes(sales, stores))
        fitted = category.forecast_history().select("sku_category", "date", F.col("forecast").alias("fitted"))
        kept = PN.drop_zero_selling(sales).where((F.col("date") <= F.lit(train_end)) & F.col("sales").isNotNull())
        rows = (kept.join(fitted, ["sku_category", "date"]).join(codes, "store_id")
                .withColumn("residual", F.col("fitted") - F.col("sales")).select("*", *PN.calendar_columns(F.col("date"))))
        model = (store_pipeline or FC.regressor_pipeline(FC.STORE_FEATURES, "residual")).fit(FC._assembled(rows, FC.STORE_FEATURES))
        return cls(category, codes, model)

    def forecast(self, rows: DataFrame, by_category: DataFrame | None = None) -> DataFrame:
        """Forecast per store, category and date of ``rows``, from their ``onpromotion``; repeated keys are averaged.

        ``by_category`` gives category forecasts made before; otherwise they are made from ``rows``. The forecast is
        null where the category has none. Forecasts may be negative.
        """
        by_category = self.category.forecast(rows) if by_category is None else by_category
        keys = rows.groupBy(*STORE_KEY).agg(F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"))
        keys = keys.join(self.stores, "store_id", "left").select("*", *PN.calendar_columns(F.col("date")))
        scored = self.model.transform(FC._assembled(keys, FC.STORE_FEATURES))
        category = by_category.select("sku_category", "date", F.col("forecast").alias("by_category"))
        return scored.join(category, ["sku_category", "date"], "left").select(*STORE_KEY, (F.col("by_category") - F.col("_pred")).alias("forecast"))

    def save(self, path: str) -> None:
        """Write the trend, the tiers, the stores' codes and both models under ``path``, which must be new."""
        self.category.save(f"{path}/category")
        self.stores.write.parquet(f"{path}/stores")
        self.model.save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoreForecaster:
        return cls(CategoryForecaster.load(spark, f"{path}/category"), spark.read.parquet(f"{path}/stores"), PipelineModel.load(f"{path}/model"))
