"""Per-user first-day features of the subscriber model.

All features are aggregates of a user's own cohort rows, so every plan here is a
``groupBy`` on the user key (or on user and session) with map-side partial
aggregation. A single very active user (a test device can hold a large share of
all rows) therefore never has to fit in one task: partial aggregates are merged,
and the only per-user windows run over *pre-aggregated* rows whose count is
bounded by the number of distinct seconds in the first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import seconds_between

USER = "id_for_vendor"
SESSION = "app_session_id"

# Device families, checked in this priority order (lower-cased substring match).
DEVICE_FAMILIES = ("ipad", "iphone", "ipod")

# Fixed tier corrections of the country lookup: countries missing from or
# mis-scored by the indicator year, and app-store spellings of indicator names.
TIER_OVERRIDES = {
    "Yemen": 0, "Venezuela": 0, "Eritrea": 0, "Congo - Brazzaville": 0,
    "Bosnia & Herzegovina": 2, "Macedonia": 2,
    "Taiwan": 3,
}
TIER_ALIASES = {
    "Hong Kong (China)": "Hong Kong",
    "Myanmar (Burma)": "Myanmar",
}

FEATURE_COLUMNS = [
    "total_usage_time", "num_unique_features", "num_of_unique_sessions", "accepted_mean",
    "actions_count", "gdp_value", "delta_s_between_sessions_mean",
    "delta_s_between_sessions_median", "delta_s_between_sessions_std", "device_ipad",
    "device_iphone", "device_ipod", "action_per_session", "normalize_usage_time",
]
FEATURE_TABLE_COLUMNS = ["id_for_vendor"] + FEATURE_COLUMNS + ["subscriber"]
GAP_COLUMNS = ["delta_s_between_sessions_mean", "delta_s_between_sessions_median",
               "delta_s_between_sessions_std"]


def _first_non_null(value: str, order: str):
    """Value on the row with the smallest ``order`` among rows where it is set."""
    v = F.col(value)
    return F.min_by(v, F.when(v.isNotNull(), F.col(order)))


def user_activity(cohort: DataFrame) -> DataFrame:
    """Usage seconds, distinct features and sessions, acceptance and mean label."""
    return cohort.groupBy(USER).agg(
        F.coalesce(F.sum("usage_duration"), F.lit(0.0)).alias("total_usage_time"),
        F.count_distinct("feature_name").alias("num_unique_features"),
        F.count_distinct(SESSION).alias("num_of_unique_sessions"),
        F.avg(F.col("accepted").cast("double")).alias("accepted_mean"),
        F.count("accepted").alias("actions_count"),
        F.avg(F.col("subscriber").cast("double")).alias("subscriber_mean"))


def _session_level(cohort: DataFrame) -> DataFrame:
    """Per (user, session): answered actions and duration of the first timed action."""
    dur = F.col("usage_duration")
    # Time, then row number, as one number: Spark hashes aggregates of numbers, but sorts all events for those of structs.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("device_timestamp"))
    order = micros.cast("decimal(18,0)") * F.lit(str(2**64)).cast("decimal(20,0)") + F.col("row_seq").cast("decimal(19,0)")
    return cohort.groupBy(USER, SESSION).agg(
        F.count("accepted").alias("_answered"),
        F.min_by(dur, F.when(dur.isNotNull(), order)).alias("_first_dur"))


def session_summaries(cohort: DataFrame) -> DataFrame:
    """Per user: sessions, mean answered actions per session, summed session-opening time."""
    return _session_level(cohort).groupBy(USER).agg(
        F.count(F.lit(1)).alias("num_of_unique_sessions"),
        F.avg(F.col("_answered").cast("double")).alias("action_per_session"),
        F.coalesce(F.sum("_first_dur"), F.lit(0.0)).alias("time_first_session"))


def actions_per_session(cohort: DataFrame) -> DataFrame:
    return session_summaries(cohort).select(USER, "action_per_session")


def session_opening_time(cohort: DataFrame) -> DataFrame:
    return session_summaries(cohort).select(USER, "time_first_session")


def gap_value_counts(cohort: DataFrame) -> DataFrame:
    """``(user, gap_seconds, count)`` of gaps between consecutive events of a session.

    Events are dealt out once by user and session, with no more than their time, and sorted there.
    """
    order = Window.partitionBy(USER, SESSION).orderBy("device_timestamp")
    gap = seconds_between(F.lag("device_timestamp").over(order), F.col("device_timestamp"))
    gaps = cohort.select(USER, SESSION, "device_timestamp").select(USER, gap.alias("gap")).where(F.col("gap").isNotNull())
    return gaps.groupBy(USER, "gap").agg(F.count(F.lit(1)).alias("m"))


def event_gap_stats(cohort: DataFrame) -> DataFrame:
    """Per user: mean, median and sample std of within-session gaps, in seconds.

    Users without any gap are absent; a user with one gap has std 0. All three come from one pass over a
    user's distinct gaps, of which a day has a bounded number.
    """
    user = Window.partitionBy(USER)
    upto = user.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap, m, n, end = F.col("gap"), F.col("m"), F.col("_n"), F.col("_end")
    counts = gap_value_counts(cohort).select(
        USER, "gap", "m", F.sum("m").over(upto).alias("_end"), F.sum("m").over(user).alias("_n"),
        (F.sum(m * gap).over(user) / F.sum("m").over(user)).alias("_mean"))
    # The median lies halfway between the order statistics number (n - 1) / 2, rounded down and up.
    stats = counts.groupBy(USER).agg(
        F.first("_n").alias("_n"), F.first("_mean").alias("delta_s_between_sessions_mean"),
        F.sum(m * F.pow(gap - F.col("_mean"), 2)).alias("_ss"),
        F.min(F.when(end > F.floor((n - 1) / 2), gap)).alias("_low"),
        F.min(F.when(end > F.floor(n / 2), gap)).alias("_high"))
    return stats.select(
        USER, "delta_s_between_sessions_mean", ((F.col("_low") + F.col("_high")) / 2).alias("delta_s_between_sessions_median"),
        F.when(n > 1, F.sqrt(F.col("_ss") / (n - 1))).otherwise(F.lit(0.0)).alias("delta_s_between_sessions_std"))


def device_family(device: F.Column) -> F.Column:
    """Lower-cased device text collapsed to ipad / iphone / ipod by substring."""
    low = F.lower(device)
    out = low
    for fam in reversed(DEVICE_FAMILIES):
        out = F.when(low.contains(fam), F.lit(fam)).otherwise(out)
    return out


def device_indicator_columns(family: F.Column) -> list[F.Column]:
    """One 0/1 column per frozen device family; null and other devices give zeros."""
    return [F.coalesce((family == F.lit(f)).cast("int"), F.lit(0)).alias(f"device_{f}")
            for f in DEVICE_FAMILIES]


def device_one_hot(cohort: DataFrame) -> DataFrame:
    """Family of each user's first reported device, as three 0/1 columns."""
    first = cohort.groupBy(USER).agg(_first_non_null("device", "row_seq").alias("_dev"))
    fam = device_family(F.col("_dev"))
    return first.select(USER, fam.alias("device"), *device_indicator_columns(fam))


def _literal_rows(rows: list[tuple], names: list[str]) -> F.Column:
    return F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(r, names)]) for r in rows])


def country_gdp_tiers(indicator: DataFrame, year: int = 2020,
                      overrides: dict[str, int] | None = None,
                      aliases: dict[str, str] | None = None) -> DataFrame:
    """Country name -> GDP-per-capita quartile tier (0..3) for one indicator year.

    Edges are interpolated quartiles over the year's rows; the tier counts edges
    strictly below the value. Fixed overrides replace or add entries, then each
    alias copies its target's tier when the target exists.
    """
    overrides = TIER_OVERRIDES if overrides is None else overrides
    aliases = TIER_ALIASES if aliases is None else aliases
    rows = indicator.where(F.col("year") == F.lit(year)).select("entity", "gdp_per_capita_ppp")
    # Three quartile edges: scalars, applied as literals.
    edges = rows.agg(F.percentile("gdp_per_capita_ppp", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
                     .alias("_e")).first()["_e"] or []
    v = F.col("gdp_per_capita_ppp")
    tier = sum((v > F.lit(float(e))).cast("int") for e in edges) if edges else F.lit(0)
    base = (rows.groupBy("entity").agg(F.max(tier).alias("gdp_value"))
            .select(F.col("entity").alias("country"), F.col("gdp_value").cast("int")))
    spark = indicator.sparkSession
    fixed = spark.range(1).select(F.inline(_literal_rows(
        [(k, int(v)) for k, v in overrides.items()], ["country", "gdp_value"])))
    patched = base.join(fixed, "country", "left_anti").unionByName(fixed)
    alias_map = spark.range(1).select(F.inline(_literal_rows(
        list(aliases.items()), ["country", "target"])))
    alias_rows = (alias_map.join(patched.withColumnRenamed("country", "target"), "target")
                  .select("country", "gdp_value"))
    return (patched.join(alias_rows, "country", "left_anti").unionByName(alias_rows)
            .select("country", F.col("gdp_value").cast("int")))


def user_country_tier(cohort: DataFrame, tiers: DataFrame) -> DataFrame:
    """Country on each user's first cohort row (even if null) and its tier."""
    first = cohort.groupBy(USER).agg(F.min_by("country", "row_seq").alias("country"))
    lookup = tiers.select(F.col("country").alias("_country"), "gdp_value")
    return (first.join(lookup, first["country"] == lookup["_country"], "left")
            .select(USER, "country", "gdp_value"))


def user_first_label(events: DataFrame) -> DataFrame:
    """Each user's label: ``subscriber`` on their row with the smallest ``row_seq``."""
    return events.groupBy(USER).agg(F.min_by("subscriber", "row_seq").alias("subscriber"))


def subscriber_features(cohort: DataFrame, tiers: DataFrame) -> DataFrame:
    """The per-user feature table with its label.

    Users need a GDP tier and at least one answered action. Three aggregates are
    built (per user; per user and session; per user from gap value counts), all
    hash-partitioned by the user key, so their joins reuse that partitioning.
    """
    dur = F.col("usage_duration")
    # One row per country, so it goes to the events. Tier and device family are numbers: with text among the
    # running values of an aggregate, Spark would sort all events instead of hashing them.
    lookup = F.broadcast(tiers.select(F.col("country").alias("_country"), F.col("gdp_value").cast("int")))
    family = device_family(F.col("device"))
    code = F.when(F.col("device").isNotNull(), sum((family == name).cast("int") * i for i, name in enumerate(DEVICE_FAMILIES, 1)))
    events = cohort.join(lookup, cohort["country"] == lookup["_country"], "left").withColumn("_family", code)
    # Session counts come from the per-session aggregate, leaving one distinct
    # aggregate here (no row expansion before the shuffle).
    per_user = events.groupBy(USER).agg(
        (F.coalesce(F.sum(dur), F.lit(0.0)) / F.lit(3600.0)).alias("total_usage_time"),
        F.count_distinct("feature_name").alias("num_unique_features"),
        F.avg(F.col("accepted").cast("double")).alias("accepted_mean"),
        F.count("accepted").alias("actions_count"),
        F.floor(F.avg(F.col("subscriber").cast("double"))).cast("int").alias("subscriber"),
        F.min_by("gdp_value", "row_seq").alias("gdp_value"),
        _first_non_null("_family", "row_seq").alias("_family"))
    eligible = per_user.where(F.col("gdp_value").isNotNull() & (F.col("actions_count") > 0))
    sessions = session_summaries(cohort).select(USER, "num_of_unique_sessions", "action_per_session")
    gaps = event_gap_stats(cohort)
    joined = eligible.join(sessions, USER, "inner").join(gaps, USER, "left")
    return joined.select(
        USER, "total_usage_time", "num_unique_features", "num_of_unique_sessions",
        "accepted_mean", "actions_count", "gdp_value",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in GAP_COLUMNS],
        *[F.coalesce((F.col("_family") == i).cast("int"), F.lit(0)).alias(f"device_{name}") for i, name in enumerate(DEVICE_FAMILIES, 1)],
        "action_per_session",
        (F.col("total_usage_time") * F.col("num_of_unique_sessions") * F.col("action_per_session"))
        .alias("normalize_usage_time"),
        "subscriber")
