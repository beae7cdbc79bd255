"""Physical-plan checks: no Python row UDFs or cartesian products, filters reach the scan."""

import os
from types import SimpleNamespace

import pytest

from cohortcast.operators.cohort import first_day_cohort
from cohortcast.operators.user_features import session_opening_time, subscriber_features
from cohortcast.plans import sales_jobs as SJ
from cohortcast.plans import subscriber_jobs as UJ
from cohortcast.tables import USAGE_EVENTS_SCHEMA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 tables not present")
    return path


JOBS = [UJ.first_day_cohort_events, UJ.feature_table, UJ.event_gap_stats, UJ.describe_by_class,
        UJ.box_stats, UJ.feature_correlation, UJ.stratified_split, SJ.category_daily_panel,
        SJ.forecast_training_design, SJ.trend_fit, SJ.group_mean_hierarchy_forecast, SJ.forecast_metrics]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_or_cartesian_products(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_cohort_scan_prunes_and_pushes(spark, small):
    plan = _plan(UJ.first_day_cohort_events(spark, small))
    assert "IsNotNull(device_timestamp)" in plan and "IsNotNull(install_date)" in plan


def test_column_pruning_reaches_the_scan(spark, small):
    plan = _plan(SJ.category_sales_totals(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "row_id" not in scan and "onpromotion" not in scan
    assert "GreaterThanOrEqual(date,2017-01-01)" in scan


def test_events_are_hashed_not_sorted_for_user_features(spark):
    """Text or structs among the running values of an aggregate make Spark sort, and spill, all events."""
    events = spark.createDataFrame([], USAGE_EVENTS_SCHEMA)
    tiers = spark.createDataFrame([("Chile", 1)], "country string, gdp_value int")
    cohort = first_day_cohort(events)
    assert "SortAggregate" not in _plan(subscriber_features(cohort, tiers))
    assert "SortAggregate" not in _plan(session_opening_time(cohort))


def test_event_times_are_parsed_once_per_row(spark):
    """Filters on the parsed times and hours must not parse the text again."""
    plan = _plan(first_day_cohort(spark.createDataFrame([], USAGE_EVENTS_SCHEMA).repartition(2)))
    assert plan.count("try_cast(") == 3 and plan.count("timestampdiff(") == 2


def test_sales_rows_of_the_store_model_are_not_dealt_out_by_row(spark, small):
    """Everything that is joined to the sales rows is small, however large the sales are."""
    forecasts = spark.createDataFrame([], "sku_category int, date date, split string, forecast double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = SJ._store_rows_with_features(spark, small, SimpleNamespace(forecasts=forecasts.repartition(2)))
        plan = _plan(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning(row_id" not in plan and "LeftAnti" in plan
    assert not any("SortMergeJoin" in line and "LeftAnti" in line for line in plan.splitlines())
