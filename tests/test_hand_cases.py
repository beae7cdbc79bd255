"""Small hand-computed cases for each operator, on rows the tests build.

All ids, devices and countries below are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.ml import forecast as FC
from cohortcast.operators import cohort as C
from cohortcast.operators import evaluation as E
from cohortcast.operators import forecast_metrics as M
from cohortcast.operators import panel as PN
from cohortcast.operators import scaling as SC
from cohortcast.operators import user_features as U
from cohortcast.tables import USAGE_EVENTS_SCHEMA

INSTALL = "2021-05-01 10:00:00"


def _event(row_seq, ts, sub=None, user="U1", session="s1", device="iPhone 12", country="Utopia",
           accepted=1, duration=5.0, label=0, feature="scan"):
    return (row_seq, user, ts, INSTALL, sub, label, session, feature, duration, accepted, device, country)


def _events(spark, rows):
    return spark.createDataFrame(rows, USAGE_EVENTS_SCHEMA)


def test_horizon_boundaries(spark):
    rows = [_event(1, "2021-05-01 09:59:59"), _event(2, "2021-05-01 10:00:00"),
            _event(3, "2021-05-02 10:00:59"), _event(4, "2021-05-02 10:01:00")]
    kept = {r.row_seq for r in C.first_day_cohort(_events(spark, rows)).collect()}
    assert kept == {2, 3}
    hours = {r.row_seq: r.hours_since_install for r in C.lifecycle_hours(_events(spark, rows)).collect()}
    assert hours[1] == pytest.approx(-1 / 60) and hours[3] == 24.0


def test_subscription_boundary_and_no_subscribers(spark):
    rows = [_event(1, "2021-05-01 11:00:00", sub="2021-05-02 10:00:59", user="A"),
            _event(2, "2021-05-01 11:00:00", sub="2021-05-02 10:01:00", user="B"),
            _event(3, "2021-05-01 11:00:00", sub=None, user="C")]
    kept = {r.id_for_vendor for r in C.first_day_cohort(_events(spark, rows)).collect()}
    assert kept == {"B", "C"}
    only_c = [r for r in rows if r[1] == "C"]
    assert C.first_day_cohort(_events(spark, only_c)).count() == 1


def test_malformed_times_are_dropped_not_raised(spark):
    # Deliberately malformed time texts, made up for the test.
    bad = ["", "1616161616", "2021-03-04T10:11:12Z", "2021-02-30 10:00:00", "2021-05-01 10:00:00 "]
    rows = [_event(i, ts) for i, ts in enumerate(bad)] + [_event(99, "2021-05-01 12:00:00")]
    out = C.first_day_cohort(_events(spark, rows)).collect()
    assert [r.row_seq for r in out] == [99]
    report = {r.step: (r.rows_in, r.rows_out) for r in C.filter_loss_report(_events(spark, rows)).collect()}
    assert report["parse"] == (6, 1)


def test_gap_statistics(spark):
    rows = [_event(1, "2021-05-01 10:00:00"), _event(2, "2021-05-01 10:00:10"),
            _event(3, "2021-05-01 10:00:40"), _event(4, "2021-05-01 10:16:40", session="s2"),
            _event(5, "2021-05-01 10:17:00", session="s2"),
            _event(6, "2021-05-01 10:00:00", user="ONEGAP"), _event(7, "2021-05-01 10:00:05", user="ONEGAP"),
            _event(8, "2021-05-01 10:00:00", user="NOGAP")]
    cohort = C.first_day_cohort(_events(spark, rows))
    stats = {r.id_for_vendor: r for r in U.event_gap_stats(cohort).collect()}
    assert stats["U1"].delta_s_between_sessions_mean == 20.0
    assert stats["U1"].delta_s_between_sessions_median == 20.0
    assert stats["U1"].delta_s_between_sessions_std == pytest.approx(10.0)
    assert stats["ONEGAP"].delta_s_between_sessions_std == 0.0
    assert "NOGAP" not in stats


def test_repeated_actions_give_zero_gaps(spark):
    rows = [_event(1, "2021-05-01 10:00:00"), _event(2, "2021-05-01 10:00:00"), _event(3, "2021-05-01 10:00:30")]
    s = U.event_gap_stats(C.first_day_cohort(_events(spark, rows))).first()
    assert (s.delta_s_between_sessions_mean, s.delta_s_between_sessions_median) == (15.0, 15.0)


def test_label_truncation_and_device(spark):
    rows = [_event(1, "2021-05-01 10:00:00", label=1, device=None),
            _event(2, "2021-05-01 10:01:00", label=1, device="iPad Pro"),
            _event(3, "2021-05-01 10:02:00", label=0, device="IPHONE XR")]
    cohort = C.first_day_cohort(_events(spark, rows))
    tiers = spark.createDataFrame([("Utopia", 2)], "country string, gdp_value int")
    f = U.subscriber_features(cohort, tiers).first()
    assert f.subscriber == 0
    assert (f.device_ipad, f.device_iphone, f.device_ipod) == (1, 0, 0)
    assert f.delta_s_between_sessions_std == pytest.approx(0.0)


def test_country_tier_overrides(spark):
    rows = [(f"C{i}", None, 2020, float(v)) for i, v in enumerate([1, 2, 3, 4, 5, 6])]
    rows += [("Hong Kong", "HKG", 2020, 6.0), ("Yemen", "YEM", 2019, 1.0)]
    ind = spark.createDataFrame(rows, "entity string, code string, year int, gdp_per_capita_ppp double")
    tiers = {r.country: r.gdp_value for r in U.country_gdp_tiers(ind).collect()}
    # values 1..6 and 6: edges 2.5, 4, 5.5 over the seven rows
    assert tiers["C0"] == 0 and tiers["C3"] == 1 and tiers["C5"] == 3
    assert tiers["Yemen"] == 0 and tiers["Taiwan"] == 3
    assert tiers["Hong Kong (China)"] == tiers["Hong Kong"]
    assert "Myanmar (Burma)" not in tiers


def test_sales_tiers_from_six_values(spark):
    kept = spark.createDataFrame([(i, float(i)) for i in range(1, 7)], "sku_category int, sales double")
    tiers = {r.sku_category: r.sale_amount for r in PN.category_sales_tiers(kept).collect()}
    assert [tiers[i] for i in range(1, 7)] == [0, 0, 1, 2, 3, 3]


def test_store_codes_by_first_store(spark):
    stores = spark.createDataFrame([(1, "Z", "P", "A", 1), (2, "A", "P", "B", 2), (3, "Z", "Q", "A", 3)],
                                   "store_id long, geo string, province string, type string, `group` int")
    sales = spark.createDataFrame([(1,), (2,), (3,)], "store_id long")
    codes = {r.store_id: r.geo_code for r in PN.store_codes(sales, stores).collect()}
    assert codes == {1: 0, 2: 1, 3: 0}


def test_standardize_population_std(spark):
    df = spark.createDataFrame([("a", "train", 1.0), ("b", "train", 3.0), ("c", "val", 5.0)],
                               "id string, split string, x double")
    out = {r.id: r.x for r in SC.standardize(df, columns=["x"]).collect()}
    assert out == {"a": -1.0, "b": 1.0, "c": 3.0}


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2017, 8, 18),)], "date date")
    cal = {r.date: r for r in PN.calendar_features(df).collect()}
    a, b = cal[dt.date(2017, 1, 1)], cal[dt.date(2017, 8, 18)]
    assert (a.week_of_year, a.day_of_week, a.is_wknd, a.season) == (52, 7, 1, 0)
    assert (b.week_of_month, b.day_of_week, b.is_wknd, b.season) == (3, 5, 1, 2)


def test_zero_selling_cancels_and_true_anti_join(spark):
    sales = spark.createDataFrame([(1, 1, 5.0), (1, 1, -5.0), (1, 2, 3.0), (2, 1, None)],
                                  "store_id long, sku_category int, sales double")
    pairs = {(r.store_id, r.sku_category) for r in PN.zero_selling_pairs(sales).collect()}
    assert pairs == {(1, 1), (2, 1)}
    future = spark.createDataFrame([(1, 2, 7)], "store_id long, sku_category int, row_id long")
    assert PN.drop_zero_selling_future(future, PN.zero_selling_pairs(sales)).count() == 1


def test_trend_continues_into_future(spark):
    days = [dt.date(2017, 1, 1) + dt.timedelta(days=i) for i in range(11)]
    panel = spark.createDataFrame([(1, d, 2.0 + 3.0 * (i + 1), 0.0, 1) for i, d in enumerate(days[:10])],
                                  "sku_category int, date date, sales double, onpromotion double, n_rows long")
    tiers = spark.createDataFrame([(1, 0.0, 0)], "sku_category int, total_sales double, sale_amount int")
    design = PN.training_design(panel, tiers)
    fut_rows = spark.createDataFrame([(1, days[10], 1, 0)],
                                     "sku_category int, date date, store_id long, onpromotion int")
    fut = PN.future_design(fut_rows, design.select("date").distinct().count(), tiers)
    coefs = FC.fit_trend(design, days[9])
    f = FC.apply_trend(fut, coefs).first()
    assert f.trend == 11 and f.fitted == pytest.approx(35.0)


def test_gmean_tie_goes_to_higher_threshold_and_confusion(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    best = E.best_gmean_from_scores(scored).first()
    assert best.threshold == 0.8 and best.gmean == pytest.approx(math.sqrt(0.5))
    pred = E.apply_threshold(scored, 0.35)
    m = E.classification_metrics(pred).first()
    assert (m.tp, m.fp, m.fn) == (2, 1, 0)
    assert (m.precision, m.recall, m.f1) == pytest.approx((2 / 3, 1.0, 0.8))
    cells = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(pred).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_forecast_metrics_by_hand(spark):
    pairs = spark.createDataFrame([(1, 10.0, 12.0), (1, 20.0, 18.0), (1, 40.0, 30.0)],
                                  "sku_category int, actual double, predicted double")
    m = M.forecast_metrics(pairs).first()
    assert (m.mse, m.rmse, m.mae) == pytest.approx((36.0, 6.0, 14 / 3))
    assert (m.median_absolute_error, m.bias, m.median_relative_error) == pytest.approx((2.0, 10 / 3, 20.0))
    assert m.std_relative_error == pytest.approx(7.6376, abs=1e-4)
    assert m.sum_of_sales == 70.0


def test_zero_actual_makes_relative_error_infinite(spark):
    pairs = spark.createDataFrame([(1, 0.0, 1.0), (1, 0.0, 0.0), (1, 10.0, 9.0)],
                                  "sku_category int, actual double, predicted double")
    m = M.forecast_metrics(pairs).first()
    assert m.median_relative_error == pytest.approx(math.inf) or m.median_relative_error > 1e300
    assert m.std_relative_error is None


def test_store_residual_and_forecast_signs(spark):
    kept = spark.createDataFrame([(1, 7, 1, dt.date(2017, 1, 1), 7.0)],
                                 "row_id long, store_id long, sku_category int, date date, sales double")
    fit = spark.createDataFrame([(1, dt.date(2017, 1, 1), 10.0)], "sku_category int, date date, fitted double")
    res = FC.store_residuals(kept, fit, dt.date(2017, 5, 31))
    assert res.first().residual == 3.0
    cat = spark.createDataFrame([(1, dt.date(2017, 9, 1), 12.0)], "sku_category int, date date, forecast double")
    keys = spark.createDataFrame([(7, 1, dt.date(2017, 9, 1), "future")],
                                 "store_id long, sku_category int, date date, split string")
    assert FC.group_mean_hierarchy(cat, res, keys).first().forecast == 9.0


def test_wide_then_long_gives_back_the_panel(spark):
    rows = [(c, dt.date(2017, 1, d), float(c * 10 + d) if (c + d) % 3 else None)
            for c in (1, 2, 16, 17) for d in range(1, 6)]
    panel = spark.createDataFrame(rows, "sku_category int, date date, sales double")
    back = PN.category_sales_long(PN.category_sales_wide(panel))
    want = {(r.sku_category, r.date, r.sales) for r in panel.collect() if r.sales is not None and r.sku_category <= 16}
    assert {(r.sku_category, r.date, r.sales) for r in back.collect()} == want
