"""Saved forecasters and polynomial trends on small made series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.ml import forecast as FC
from cohortcast.ml.forecaster import StoreForecaster
from cohortcast.ml.trends import compare_trend_orders

START = dt.date(2017, 1, 1)
SCHEMA = "row_id long, date date, store_id long, sku_category int, sales double, onpromotion int"


def small(features):
    return FC.regressor_pipeline(features, "residual", max_iter=3, max_depth=3)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i * 10 + 2 * s + c, START + dt.timedelta(days=i), s, c, 0.0 if (s, c) == (2, 2) else 10.0 * s + c + i / 10 + 5 * (i % 5 == 0), int(i % 5 == 0))
            for i in range(60) for s in (1, 2) for c in (1, 2)]
    stores = spark.createDataFrame([(1, "a", "p", "A", 1), (2, "b", "p", "B", 2)], "store_id long, geo string, province string, type string, `group` int")
    return spark.createDataFrame(rows, SCHEMA), stores


def test_a_loaded_forecaster_gives_the_same_forecasts(spark, tables, scratch):
    sales, stores = tables
    end = START + dt.timedelta(days=59)
    fitted = StoreForecaster.fit(sales, stores, end, small(FC.RESIDUAL_FEATURES), small(FC.STORE_FEATURES))
    fitted.save(f"{scratch}/model")
    loaded = StoreForecaster.load(spark, f"{scratch}/model")
    days = [(i, end + dt.timedelta(days=1 + i // 4), 1 + i % 2, 1 + i // 2 % 2, None, int(i > 12)) for i in range(20)] + [(99, end, 1, 77, None, 0)]
    rows = spark.createDataFrame(days, SCHEMA)
    first, again = (sorted(map(tuple, x.collect())) for x in (fitted.forecast(rows), loaded.forecast(rows.orderBy(F.desc("row_id")))))
    assert first == again and len(first) == 21
    assert [r[3] for r in first if r[1] == 77] == [None]
    assert all(r[3] is not None for r in first if r[1] != 77)
    without = {r[:3]: r[3] for r in map(tuple, loaded.forecast(rows.withColumn("onpromotion", F.lit(0))).collect())}
    assert all(without[r[:3]] == r[3] for r in first if r[2] <= end + dt.timedelta(days=3))  # no promotion is planned until then
    assert any(without[r[:3]] != r[3] for r in first if r[3] is not None)
    with pytest.raises(ValueError):
        loaded.category.forecast_history()


def test_trend_orders_equal_numpy(spark):
    rng = np.random.default_rng(8)
    end = START + dt.timedelta(days=799)
    rows = [(c, START + dt.timedelta(days=i), i + 1, float(1e4 * c + (i / 100) ** c + rng.normal())) for c in (1, 2, 3) for i in range(900)]
    rows += [(8, START, 1, 5.0), (8, START + dt.timedelta(days=1), 2, 6.0), (8, START, 1, None), (9, START, 1, 5.0)]
    found = compare_trend_orders(spark.createDataFrame(rows, "sku_category int, date date, trend int, sales double"), end).toPandas()
    for c in (1, 2, 3):
        x, y = np.array([(r[2], r[3]) for r in rows if r[0] == c]).T
        own = found[found.sku_category == c].sort_values("trend_order")
        assert own.trend_order.tolist() == [1, 2, 3, 4]
        assert (np.diff(own.train_rmse) <= 1e-9).all()
        late = []
        for order, rmse, mae in zip(own.trend_order, own.train_rmse, own.val_mae):
            error = y - np.polynomial.Polynomial.fit(x[:800], y[:800], order)(x)
            late.append(np.abs(error[800:]).mean())
            assert rmse == pytest.approx(np.sqrt((error[:800] ** 2).mean()), rel=1e-7)
            assert mae == pytest.approx(late[-1], rel=1e-6)
        assert own.trend_order[own.best].tolist() == [int(np.argmin(late)) + 1]
    two = found[found.sku_category == 8]
    assert two.trend_order.tolist() == [1] and two.train_rmse.iloc[0] == pytest.approx(0, abs=1e-9) and not two.best.any()
    assert 9 not in set(found.sku_category)
