"""How install cohorts turn into subscribers, how long they stay, and which first actions go with subscribing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import parse_wallclock, seconds_between

DAY = 24 * 3600
CONVERSION_DAYS = (1, 7, 14, 30, 60, 90)
RETENTION_WEEKS = 13


def _last_seen(raw: DataFrame) -> F.Column:
    """The latest event time of the whole log: what lies after it can't be known yet."""
    last = raw.agg(F.max(parse_wallclock("device_timestamp"))).first()[0]
    return F.lit(None if last is None else str(last)).cast("timestamp_ntz")


def _users(raw: DataFrame) -> DataFrame:
    """Install and subscription time of each user, the earliest that parse; users without an install are left out."""
    users = raw.groupBy("id_for_vendor").agg(F.min(parse_wallclock("install_date")).alias("install"),
                                             F.min(parse_wallclock("subscription_date")).alias("subscription"))
    return users.where("install is not null").withColumn("install_month", F.trunc("install", "month"))


def _complete(last_seen: F.Column, seconds: F.Column) -> F.Column:
    """True where even the month's last new user had ``seconds`` before the log ends."""
    return F.coalesce(seconds_between("latest_install", last_seen) >= seconds, F.lit(False)).alias("complete")


def install_cohort_conversion(raw: DataFrame, days: Sequence[int] = CONVERSION_DAYS) -> DataFrame:
    """Share of each month's new users who subscribe within so many days of their install.

    Subscriptions before the install count too. ``complete`` tells months whose users all had that long; the
    shares of others can still rise. Users are counted once, before the months are summed.
    """
    within = seconds_between("install", "subscription")
    months = _users(raw).groupBy("install_month").agg(
        F.count("*").alias("users"), F.max("install").alias("latest_install"),
        *(F.count_if(within <= d * DAY).alias(f"within_{d}") for d in days))
    rows = F.inline(F.array(*(F.struct(F.lit(d).alias("days"), F.col(f"within_{d}").alias("subscribers")) for d in days)))
    return (months.select("install_month", "users", "latest_install", rows)
            .select("install_month", "days", "users", "subscribers", (F.col("subscribers") / F.col("users")).alias("share"),
                    _complete(_last_seen(raw), F.col("days") * DAY)))


def install_cohort_retention(raw: DataFrame, weeks: int = RETENTION_WEEKS) -> DataFrame:
    """Share of each month's new users who are active in each week after their own install, week 0 first.

    A user's events are first reduced to the distinct weeks they fall into, so repeated actions change nothing and
    no user's log has to fit into one task.
    """
    users = _users(raw)
    week = F.floor(seconds_between("install", "at") / (7 * DAY)).cast("int")
    seen = (raw.select("id_for_vendor", parse_wallclock("device_timestamp").alias("at")).where("at is not null").distinct()
            .join(users, "id_for_vendor").select("id_for_vendor", "install_month", week.alias("week"))
            .where(F.col("week").between(0, weeks - 1)).distinct().groupBy("install_month", "week").agg(F.count("*").alias("active")))
    months = users.groupBy("install_month").agg(F.count("*").alias("users"), F.max("install").alias("latest_install"))
    rows = months.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))).join(seen, ["install_month", "week"], "left")
    active = F.coalesce("active", F.lit(0))
    return rows.select("install_month", "week", "users", active.alias("active"), (active / F.col("users")).alias("share"),
                       _complete(_last_seen(raw), (F.col("week") + 1) * 7 * DAY))


def _action() -> F.Column:
    """An action's name without case and outer white space."""
    return F.regexp_replace(F.lower("feature_name"), r"^[ \t\r\n]+|[ \t\r\n]+\z", "").alias("action")


def action_transitions(cohort: DataFrame) -> DataFrame:
    """How often each first-day action is followed by each other one, or by the end of its session (the empty action).

    Rows without a named action are skipped. A session's rows are ordered by time, then by ``row_seq``. Sessions are
    ordered within one window each, which holds a session's first day at most.
    """
    session = Window.partitionBy("id_for_vendor", "app_session_id").orderBy("device_timestamp", "row_seq")
    steps = (cohort.select("id_for_vendor", "app_session_id", "device_timestamp", "row_seq", _action()).where("action != ''")
             .withColumn("next_action", F.coalesce(F.lead("action").over(session), F.lit(""))))
    pairs = (steps.groupBy("action", "next_action", "id_for_vendor").agg(F.count("*").alias("n"))
             .groupBy("action", "next_action").agg(F.sum("n").alias("transitions"), F.count("*").alias("users")))
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("action"))
    return pairs.select("action", "next_action", "transitions", "users", share.alias("share"))


def action_lift(cohort: DataFrame) -> DataFrame:
    """For each action of the first day, how much likelier its users are to subscribe than all users.

    ``cohort`` holds first-day events. Case and outer white space of an action's name don't matter, and repeating an
    action changes nothing. ``lift`` is null if nobody subscribes.
    """
    labels = cohort.groupBy("id_for_vendor").agg(F.min_by("subscriber", "row_seq").alias("label"))
    taken = cohort.select("id_for_vendor", _action()).where("action != ''").distinct()
    counts = taken.join(labels, "id_for_vendor").groupBy("action").agg(F.count("*").alias("users"), F.count_if(F.col("label") == 1).alias("subscribers"))
    overall = labels.agg(F.avg((F.col("label") == 1).cast("int"))).first()[0]
    rate = F.col("subscribers") / F.col("users")
    lift = rate / F.lit(overall) if overall else F.lit(None).cast("double")
    return counts.select("action", "users", "subscribers", rate.alias("subscription_rate"), lift.alias("lift"))
