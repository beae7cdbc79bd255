"""Polynomial sales trends of several orders, fitted to all categories at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def fit_polynomials(rows: DataFrame, highest: int = 4) -> DataFrame:
    """Least-squares polynomials of order 1 to ``highest`` of ``sales`` in ``trend``, per category.

    ``trend`` is first moved and scaled to lie between -1 and 1, where powers stay well apart. One grouped
    pass sums the powers, and a small system per category and order gives its coefficients. Rows
    with a null are ignored. An order needs more distinct trend values than its number, and is absent otherwise.

    Returns ``sku_category``, ``trend_order``, ``centre``, ``half_range`` and the ``coefficients``, constant first.
    """
    rows = rows.select("sku_category", F.col("trend").cast("double").alias("x"), F.col("sales").alias("y")).dropna()
    limits = rows.groupBy("sku_category").agg(
        ((F.max("x") + F.min("x")) / 2).alias("centre"), F.greatest((F.max("x") - F.min("x")) / 2, F.lit(0.5)).alias("half_range"),
        F.count_distinct("x").alias("distinct_values"))
    t = (F.col("x") - F.col("centre")) / F.col("half_range")
    moments = (rows.join(limits, "sku_category").withColumn("t", t).groupBy("sku_category", "centre", "half_range", "distinct_values")
               .agg(F.array(*(F.sum(F.pow("t", F.lit(k))) for k in range(2 * highest + 1))).alias("powers"),
                    F.array(*(F.sum(F.col("y") * F.pow("t", F.lit(k))) for k in range(highest + 1))).alias("products")))

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                for order in range(1, min(highest, row.distinct_values - 1) + 1):
                    places = np.arange(order + 1)
                    matrix = np.asarray(row.powers)[places[:, None] + places]
                    found.append((row.sku_category, order, row.centre, row.half_range, np.linalg.solve(matrix, np.asarray(row.products)[places])))
            yield pd.DataFrame(found, columns=["sku_category", "trend_order", "centre", "half_range", "coefficients"])

    return moments.mapInPandas(solved, "sku_category int, trend_order int, centre double, half_range double, coefficients array<double>")


def polynomial_value(trend: str = "trend") -> F.Column:
    """The value of a row's polynomial from ``fit_polynomials`` at its ``trend``."""
    t = (F.col(trend) - F.col("centre")) / F.col("half_range")
    return F.aggregate(F.reverse("coefficients"), F.lit(0.0), lambda total, c: total * t + c)


def compare_trend_orders(design: DataFrame, train_end: dt.date, highest: int = 4, tie: float = 1e-6) -> DataFrame:
    """Training and validation error of each trend order per category, and the ``best`` one.

    Trends are fitted to the rows of ``design`` up to ``train_end``. ``best`` marks the lowest order whose mean absolute
    error on later rows is within ``tie`` of the category's least; no order is best without later rows.
    """
    rows = cut_lineage(design.select("sku_category", "date", "trend", "sales").where("sales is not null"))
    train = F.col("date") <= F.lit(train_end)
    error = F.col("sales") - polynomial_value()
    errors = (rows.join(fit_polynomials(rows.where(train), highest), "sku_category").groupBy("sku_category", "trend_order")
              .agg(F.sqrt(F.avg(F.when(train, error * error))).alias("train_rmse"), F.avg(F.when(~train, F.abs(error))).alias("val_mae")))
    category = Window.partitionBy("sku_category")
    close = F.col("val_mae") <= F.min("val_mae").over(category) + tie
    first = F.min(F.when(close, F.col("trend_order"))).over(category)
    return errors.select("sku_category", "trend_order", "train_rmse", "val_mae", F.coalesce(first == F.col("trend_order"), F.lit(False)).alias("best"))
