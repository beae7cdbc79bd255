"""First-day cohort of app events.

The label asks whether a user subscribes *after* their first day, so the
features may only look at the first ``horizon`` hours after install, and users
who subscribed within those hours must be left out, otherwise the label leaks
into the features.

Every step here is a row-local projection or filter on the event log: no
shuffle, and Catalyst fuses the chain into one scan with whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import hours_between
from ..sources.events import with_parsed_times, with_values

DEFAULT_HORIZON_HOURS = 24.0

COHORT_COLUMNS = [
    "row_seq", "id_for_vendor", "device_timestamp", "install_date", "subscription_date",
    "hours_since_install", "hours_to_subscribe", "subscriber", "app_session_id",
    "feature_name", "usage_duration", "accepted", "device", "country",
]


def parsed_events(raw: DataFrame) -> DataFrame:
    """Raw events with parsed times and lifecycle hours; unparseable rows dropped.

    An unparseable subscription time counts as no subscription.
    """
    present = F.col("device_timestamp").isNotNull() & F.col("install_date").isNotNull()
    parsed = with_parsed_times(raw.filter(present)).filter(F.col("_ts").isNotNull() & F.col("_install").isNotNull())
    return with_values(parsed, hours_between("_install", "_ts").alias("hours_since_install"),
                       hours_between("_install", "_sub").alias("hours_to_subscribe"))


def lifecycle_hours(raw: DataFrame) -> DataFrame:
    """Hours from install to each event and to the subscription (null if none)."""
    return parsed_events(raw).select("row_seq", "id_for_vendor", "hours_since_install", "hours_to_subscribe")


def _in_window(horizon: float):
    h = F.col("hours_since_install")
    return (h <= F.lit(horizon)) & (h >= F.lit(0.0))


def _not_early_converter(horizon: float):
    s = F.col("hours_to_subscribe")
    return s.isNull() | (s > F.lit(horizon))


def _cohort_projection(df: DataFrame) -> DataFrame:
    return df.select(
        "row_seq", "id_for_vendor",
        F.col("_ts").alias("device_timestamp"),
        F.col("_install").alias("install_date"),
        F.col("_sub").alias("subscription_date"),
        "hours_since_install", "hours_to_subscribe", "subscriber", "app_session_id",
        "feature_name", "usage_duration", "accepted", "device", "country")


def first_day_cohort(raw: DataFrame, horizon: float = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Events in the first ``horizon`` hours of users not converted within them.

    Null-aware: users without a subscription always pass the leakage filter, and
    a table without any subscriber keeps every in-window row.
    """
    return _cohort_projection(
        parsed_events(raw).filter(_in_window(horizon) & _not_early_converter(horizon)))


def late_converters(cohort: DataFrame) -> DataFrame:
    """Cohort rows of users who subscribed, necessarily after the horizon."""
    return cohort.filter(F.col("hours_to_subscribe").isNotNull())


def filter_loss_report(raw: DataFrame, horizon: float = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Rows in and out of each cleaning step, with the share each step removes.

    Steps in order: parse, horizon, early_subscription, before_install. One scan
    and one global aggregate of cumulative ``count_if`` predicates.
    """
    p = with_parsed_times(raw)
    h = hours_between("_install", "_ts")
    s = hours_between("_install", "_sub")
    parsed = F.col("_ts").isNotNull() & F.col("_install").isNotNull()
    horizon_ok = parsed & (h <= F.lit(horizon))
    sub_ok = horizon_ok & (s.isNull() | (s > F.lit(horizon)))
    install_ok = sub_ok & (h >= F.lit(0.0))
    counts = p.agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(parsed).alias("n1"),
        F.count_if(horizon_ok).alias("n2"),
        F.count_if(sub_ok).alias("n3"),
        F.count_if(install_ok).alias("n4"),
    )

    def step(name: str, order: int, rows_in: str, rows_out: str) -> F.Column:
        return F.struct(F.lit(name).alias("step"), F.lit(order).alias("step_order"),
                        F.col(rows_in).alias("rows_in"), F.col(rows_out).alias("rows_out"))

    steps = F.array(step("parse", 1, "n0", "n1"), step("horizon", 2, "n1", "n2"),
                    step("early_subscription", 3, "n2", "n3"), step("before_install", 4, "n3", "n4"))
    return (counts.select(F.inline(steps))
            .withColumn("loss", F.when(F.col("rows_in") > 0,
                                       F.lit(1.0) - F.col("rows_out") / F.col("rows_in")))
            .select("step", F.col("step_order").cast("int"), "rows_in", "rows_out", "loss"))
