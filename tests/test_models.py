"""Model jobs on planted signal and the streamed scorer against batch scoring.

Planted data is generated here with seeded hashes; it is made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cohortcast.ml import forecast as FC
from cohortcast.operators import panel as PN
from cohortcast.operators.cohort import first_day_cohort
from cohortcast.operators.user_features import FEATURE_COLUMNS, subscriber_features


def _u(seed, col):
    return (F.abs(F.xxhash64(F.lit(seed), F.col(col))) % 1_000_000) / 1_000_000.0


def test_planted_hybrid_beats_trend_and_store_constants(spark):
    start = dt.date(2016, 1, 1)
    grid = (spark.range(400).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
            .withColumn("sku_category", F.explode(F.sequence(F.lit(1), F.lit(4))))
            .withColumn("store_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(4).cast("long")))))
    t = F.datediff("date", F.lit(start))
    weekly = F.when(F.weekday("date") >= 4, F.lit(15.0)).otherwise(F.lit(0.0))
    sales = grid.select(F.monotonically_increasing_id().alias("row_id"), "date", "store_id", "sku_category",
                        (F.col("sku_category") * 10 + 0.05 * t + weekly + F.col("store_id") * 3.0).alias("sales"),
                        F.lit(0).alias("onpromotion"))
    panel = PN.category_daily_panel(sales)
    tiers = PN.category_sales_tiers(sales)
    design = PN.training_design(panel, tiers)
    end = start + dt.timedelta(days=299)
    empty_future = design.limit(0).select("sku_category", "date", "trend", "onpromotion",
                                          *PN.CALENDAR_COLUMNS, "sale_amount")
    hybrid = FC.fit_hybrid(design, empty_future, end)
    val = hybrid.forecasts.where(F.col("split") == "val").join(panel.select("sku_category", "date", "sales"),
                                                                 ["sku_category", "date"])
    err = val.agg(F.avg(F.abs(F.col("forecast") - F.col("sales"))).alias("f"),
                  F.avg(F.abs(F.col("trend_part") - F.col("sales"))).alias("t")).first()
    assert err.f < err.t
    res = FC.store_residuals(sales, FC.trend_fit(design, end), end)
    means = {r.store_id: r.m for r in res.groupBy("store_id").agg(F.avg("residual").alias("m")).collect()}
    # category fit minus store sales recovers the store constants up to a shared offset
    diffs = [means[s] - means[0] for s in range(5)]
    assert diffs == pytest.approx([-3.0 * s for s in range(5)], abs=0.5)
