"""Subscriber-prediction jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads ``usage_events`` (and
``country_indicator`` where needed) from that folder, and returns a DataFrame.
Jobs whose purpose is to produce a table also write it under the session's
shared folder (see ``cohortcast.session.shared_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import evaluation as E
from ..operators import growth as G
from ..operators import profiling as P
from ..operators import splits as S
from ..operators import user_features as U
from ..operators.quantiles import exact_quantiles
from ..session import cut_lineage, input_fingerprint, reuse_or_build, run_dir
from ..sources.events import ingest_events
from ..tables import read_table, table_path

HORIZON_HOURS = 24.0
INDICATOR_YEAR = 2020


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_events")


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.first_day_cohort(_events(spark, data_dir), HORIZON_HOURS)


def _tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.country_gdp_tiers(read_table(spark, data_dir, "country_indicator"), INDICATOR_YEAR)


# Version of the feature code; part of the snapshot key so code changes rebuild it.
FEATURE_VERSION = "1"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user feature table, built lazily (not written)."""
    return U.subscriber_features(_cohort(spark, data_dir), _tiers(spark, data_dir))


def features_key(spark: SparkSession, data_dir: str) -> str:
    """Snapshot key of the feature table: code version and a fingerprint of its inputs."""
    inputs = [table_path(data_dir, "usage_events"), table_path(data_dir, "country_indicator")]
    return f"{FEATURE_VERSION}-{input_fingerprint(spark, inputs)}"


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table materialised once per state of the input files and reused.

    Profiles, splits and evaluations all start from the feature table; building
    it once (a shuffle of the raw events) instead of once per job is what a
    pipeline over these tables does. The key fingerprints the input files, so
    new or changed events rebuild it.
    """
    return reuse_or_build(spark, "user_features", features_key(spark, data_dir),
                          lambda: feature_table(spark, data_dir))


def event_lifecycle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from install to each event and to the subscription."""
    return C.lifecycle_hours(_events(spark, data_dir))


def first_day_cohort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each user's first day, leakage-free."""
    return _cohort(spark, data_dir)


def filter_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows each cleaning step removes."""
    return C.filter_loss_report(_events(spark, data_dir), HORIZON_HOURS)


def late_converter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-day events of users who subscribed after their first day."""
    return C.late_converters(_cohort(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_activity(_cohort(spark, data_dir))


def actions_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.actions_per_session(_cohort(spark, data_dir))


def event_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.event_gap_stats(_cohort(spark, data_dir))


def session_opening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.session_opening_time(_cohort(spark, data_dir))


def device_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.device_one_hot(_cohort(spark, data_dir))


def country_gdp_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiers(spark, data_dir)


def user_country_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_country_tier(_cohort(spark, data_dir), _tiers(spark, data_dir))


def subscriber_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events -> written per-user feature table, with the per-step loss report.

    Writes ``features`` (clustered by user key) and ``filter_loss`` under a new
    run folder and returns the written feature table.
    """
    out = run_dir(spark, "subscriber_feature_table")
    feats = feature_table(spark, data_dir)
    feats.sortWithinPartitions(U.USER).write.mode("overwrite").parquet(f"{out}/features")
    C.filter_loss_report(_events(spark, data_dir), HORIZON_HOURS) \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/filter_loss")
    return spark.read.parquet(f"{out}/features")


def event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event table with quarantine; returns the typed rows as written."""
    out = run_dir(spark, "event_ingest")
    result = ingest_events(spark, _events(spark, data_dir), out)
    spark.createDataFrame(
        [(result.rows_written, result.rows_quarantined)], "returned long, quarantined long"
    ).coalesce(1).write.mode("overwrite").json(f"{out}/counts")
    return spark.read.parquet(result.table_path)


def label_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per label at the parsed, cohort and feature-table stages."""
    events = _events(spark, data_dir)
    # Rows whose subscription time is malformed still count as parsed here.
    parsed_all = C.parsed_events(events)
    stages = [
        ("parsed", U.user_first_label(parsed_all.select(U.USER, "row_seq", "subscriber"))),
        ("cohort", U.user_first_label(_cohort(spark, data_dir))),
        ("features", feature_table(spark, data_dir).select(U.USER, "subscriber")),
    ]
    out = None
    for name, users in stages:
        counted = users.groupBy("subscriber").agg(F.count(F.lit(1)).alias("users")) \
            .select(F.lit(name).alias("stage"), F.col("subscriber").cast("int"), "users")
        out = counted if out is None else out.unionByName(counted)
    return out


def user_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per label among users with cohort events."""
    return (U.user_first_label(_cohort(spark, data_dir))
            .groupBy("subscriber").agg(F.count(F.lit(1)).alias("users"))
            .select(F.col("subscriber").cast("int"), "users"))


# ---------------------------------------------------------------- profiles

def _features_with_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table plus each user's summed session-opening time (0 if absent)."""
    opening = U.session_opening_time(_cohort(spark, data_dir))
    return (feature_snapshot(spark, data_dir).join(opening, U.USER, "left")
            .withColumn("time_first_session", F.coalesce(F.col("time_first_session"), F.lit(0.0))))


def class_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_populations(feature_snapshot(spark, data_dir))


def class_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_ratio(feature_snapshot(spark, data_dir))


def no_skill_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin-flip baseline over the feature table's labels."""
    return E.no_skill_metrics(feature_snapshot(spark, data_dir), "subscriber")


def outlier_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.outlier_rules(feature_snapshot(spark, data_dir))


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rows_with_nulls(_events(spark, data_dir))


def user_events_lookup(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """All raw rows of ``user`` (default: the user with the most rows)."""
    return P.rows_for_key(_events(spark, data_dir), U.USER, user)


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features_with_opening(spark, data_dir)
    cols = U.FEATURE_COLUMNS + ["time_first_session"]
    return P.summary_by_class(P.long_features(feats, cols, [U.USER, "subscriber"]))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feature_correlation(feature_snapshot(spark, data_dir), U.FEATURE_COLUMNS + ["subscriber"])


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_snapshot(spark, data_dir)
    return P.box_stats(P.long_features(feats, U.FEATURE_COLUMNS, [U.USER, "subscriber"]))


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class density of session-opening time, 50 bins over 0 to 400 seconds."""
    return P.density_histogram(_features_with_opening(spark, data_dir), "time_first_session")


def conversion_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from install to subscription among late converters, summarised."""
    late = C.late_converters(_cohort(spark, data_dir))
    days = late.groupBy(U.USER).agg((F.min_by("hours_to_subscribe", "row_seq") / 24.0).alias("days"))
    return P.one_row_summary(days, "days")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = feature_snapshot(spark, data_dir)
    return P.approx_quantiles_by_class(P.long_features(feats, U.FEATURE_COLUMNS, [U.USER, "subscriber"]))


# ---------------------------------------------------------------- splits

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """49 / 21 / 30 % train / val / test users, stratified by label, seed 27."""
    feats = feature_snapshot(spark, data_dir).select(U.USER, "subscriber")
    return S.stratified_split(feats).select(U.USER, "subscriber", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three seeded ten-fold assignments of the training users."""
    train = stratified_split(spark, data_dir).where(F.col("split") == "train")
    return S.stratified_folds(train.select(U.USER, "subscriber")) \
        .select(U.USER, "subscriber", "repeat", "fold")


def install_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new users who subscribe within 1 to 90 days of install."""
    return G.install_cohort_conversion(_events(spark, data_dir))


def install_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new users who use the app in each of the first 13 weeks."""
    return G.install_cohort_retention(_events(spark, data_dir))


def first_day_action_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much likelier users of each first-day action are to subscribe later."""
    return G.action_lift(_cohort(spark, data_dir))


def session_action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each first-day action leads to each other action, or to the end of the session."""
    return G.action_transitions(_cohort(spark, data_dir))


def subscriber_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and quartiles of every user feature per install month."""
    months = _cohort(spark, data_dir).groupBy("id_for_vendor").agg(
        F.trunc(F.min_by("install_date", "row_seq"), "month").alias("install_month"))
    features = feature_snapshot(spark, data_dir)
    names = [c for c in features.columns if c not in ("id_for_vendor", "subscriber")]
    long = cut_lineage(features.join(months, "id_for_vendor").select(
        "install_month", F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names)))))
    key = ["feature", "install_month"]
    means = long.groupBy(*key).agg(F.count("*").alias("users"), F.avg("value").alias("mean"))
    quartiles = exact_quantiles(long, key, "value", [0.25, 0.5, 0.75], materialize=False).select(
        *key, F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    return means.join(quartiles, key, "left").select(*key, "users", "mean", "q25", "q50", "q75")
