"""Each job against its expected-result SQL run by DuckDB over the same Parquet tables."""

import os

import pytest

from cohortcast.plans import sales_jobs as SJ
from cohortcast.plans import sales_sql as SS
from cohortcast.plans import subscriber_jobs as UJ
from cohortcast.plans import subscriber_sql as US

from compare import assert_same, duck

SUBSCRIBER = [
    "event_lifecycle_hours", "first_day_cohort_events", "filter_loss_report", "late_converter_events",
    "user_activity", "actions_per_session", "event_gap_stats", "session_opening_time",
    "device_one_hot", "country_gdp_tiers", "user_country_tier", "subscriber_feature_table",
    "event_ingest", "label_attrition", "user_label_counts", "class_populations", "class_ratio",
    "no_skill_metrics", "outlier_rules", "rows_with_nulls", "user_events_lookup",
    "describe_by_class", "feature_correlation", "box_stats", "feature_histogram",
    "conversion_lag_summary", "install_cohort_conversion", "install_cohort_retention",
    "first_day_action_lift", "subscriber_feature_drift", "session_action_transitions",
]
SALES = [
    "sales_ingest", "zero_selling_pairs", "drop_zero_selling", "drop_zero_selling_future",
    "category_daily_panel", "category_sales_wide", "calendar_features", "store_feature_panel",
    "category_sales_tiers", "forecast_training_design", "forecast_future_design",
    "sales_temporal_split", "trend_fit", "store_residuals", "group_mean_hybrid_forecast",
    "group_mean_hierarchy_forecast", "trend_forecast_backtest", "forecast_metrics",
    "forecast_overlay", "category_sales_totals", "daily_calendar_profile", "seasonal_profile",
    "store_correlation", "category_moving_average", "store_attribute_counts", "store_series_audit",
]
FOLDERS = ["sf0.01", "odd"]


def _folder(root, name):
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{name} tables not present")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", SUBSCRIBER)
def test_subscriber_job_matches_sql(spark, data_root, folder, name):
    d = _folder(data_root, folder)
    assert_same(getattr(UJ, name)(spark, d), duck(d, getattr(US, f"{name.upper()}_SQL")))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", SALES)
def test_sales_job_matches_sql(spark, data_root, folder, name):
    d = _folder(data_root, folder)
    assert_same(getattr(SJ, name)(spark, d), duck(d, getattr(SS, f"{name.upper()}_SQL")))


def test_store_correlation_at_scale_with_several_stores(spark, data_root):
    d = _folder(data_root, "sf0.1")
    assert_same(SJ.store_correlation(spark, d), duck(d, SS.STORE_CORRELATION_SQL))
