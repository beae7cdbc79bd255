"""Store-sales panel: pruning, daily category panel, calendar and trend design.

History rows are ``(store_id, sku_category, date)`` with sales; forecast rows
carry the same key without sales. Series that never sell are removed first (an
aggregate and an anti-join), then sales are averaged per category and day. What has
one row per series, store or category and day is sent to the sales rows, which are many and stay where they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PAIR = ["store_id", "sku_category"]
SERIES_DAY = ["sku_category", "date"]
CALENDAR_COLUMNS = ["month", "day_of_month", "day_of_year", "week_of_month", "week_of_year",
                    "day_of_week", "is_wknd", "quarter", "season"]
CATEGORY_CODES = list(range(1, 17))


def zero_selling_pairs(sales: DataFrame) -> DataFrame:
    """(store, category) pairs whose non-null sales total exactly 0.

    The zero test sums exact decimals, so cancelling values (5 and -5) give 0 in
    any summation order; all-null pairs total 0 as well.
    """
    exact = F.sum(F.col("sales").cast("decimal(38,10)"))
    totals = sales.groupBy(*PAIR).agg(F.coalesce(exact, F.lit(0).cast("decimal(38,10)")).alias("_t"))
    return (totals.where(F.col("_t") == 0)
            .select("store_id", "sku_category", F.col("_t").cast("double").alias("total_sales")))


def _without_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(pairs.select(*PAIR)), PAIR, "left_anti")


def drop_zero_selling(sales: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """History without any row of a zero-selling pair."""
    pairs = zero_selling_pairs(sales) if pairs is None else pairs
    return _without_pairs(sales, pairs)


def drop_zero_selling_future(future: DataFrame, pairs: DataFrame) -> DataFrame:
    """Forecast rows without the pairs that never sold in history (a true anti-join)."""
    return _without_pairs(future, pairs)


def category_daily_panel(kept: DataFrame) -> DataFrame:
    """Mean sales and promotions per category and day over all kept rows."""
    return kept.groupBy(*SERIES_DAY).agg(
        F.avg("sales").alias("sales"),
        F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"),
        F.count(F.lit(1)).alias("n_rows"))


def category_sales_wide(panel: DataFrame, categories: list[int] = CATEGORY_CODES) -> DataFrame:
    """One row per date, ``sales_<c>`` per category code (explicit pivot values)."""
    wide = panel.groupBy("date").pivot("sku_category", categories).agg(F.first("sales"))
    return wide.select("date", *[F.col(str(c)).alias(f"sales_{c}") for c in categories])


def category_sales_long(wide: DataFrame, categories: list[int] = CATEGORY_CODES) -> DataFrame:
    """Inverse of ``category_sales_wide``: one row per date and category with sales; nulls dropped."""
    long = wide.unpivot(["date"], [f"sales_{c}" for c in categories], "_col", "sales")
    return (long.where(F.col("sales").isNotNull())
            .select("date", F.regexp_extract("_col", r"(\d+)$", 1).cast("int").alias("sku_category"), "sales"))


def calendar_columns(date: Column, weekend_from: int = 4) -> list[Column]:
    """The nine calendar features of a date.

    ``day_of_week`` is 1 for Monday to 7 for Sunday; ``is_wknd`` marks weekdays
    ``>= weekend_from`` (0 = Monday), Friday to Sunday by default; ``season`` is 0
    for December to February up to 3 for September to November.
    """
    wd = F.weekday(date)
    m = F.month(date)
    return [
        m.alias("month"),
        F.dayofmonth(date).alias("day_of_month"),
        F.dayofyear(date).alias("day_of_year"),
        (F.floor((F.dayofmonth(date) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(date).alias("week_of_year"),
        (wd + 1).alias("day_of_week"),
        (wd >= F.lit(weekend_from)).cast("int").alias("is_wknd"),
        F.quarter(date).alias("quarter"),
        F.floor(F.pmod(m, F.lit(12)) / 3).cast("int").alias("season"),
    ]


def calendar_features(dates: DataFrame) -> DataFrame:
    """Calendar columns for each distinct ``date``."""
    d = dates.select("date").distinct()
    return d.select("date", *calendar_columns(F.col("date")))


def category_sales_tiers(kept: DataFrame) -> DataFrame:
    """Tier 0..3 of each category's total sales from interpolated quartile edges.

    The totals table has one row per category (a small dimension); its three
    edges are scalars applied as literals.
    """
    totals = kept.groupBy("sku_category").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"))
    edges = totals.agg(F.percentile("total_sales", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
                       .alias("e")).first()["e"]
    t = F.col("total_sales")
    if edges is None:
        tier = F.lit(0)
    else:
        tier = sum((t > F.lit(float(e))).cast("int") for e in edges)
    return totals.select("sku_category", "total_sales", tier.cast("int").alias("sale_amount"))


def date_spine(dates: DataFrame, offset: int | Column = 0) -> DataFrame:
    """Distinct dates numbered 1.. in order (plus ``offset``).

    The spine has one row per calendar day present, bounded by the length of the
    history rather than by the data volume, so one ordered window over it is cheap.
    """
    d = dates.select("date").distinct()
    off = offset if isinstance(offset, Column) else F.lit(int(offset))
    return d.select("date", (F.row_number().over(Window.orderBy("date")) + off).cast("int").alias("trend"))


def training_design(panel: DataFrame, tiers: DataFrame) -> DataFrame:
    """Target, shared trend index, promotions, calendar and the category's tier."""
    spine = date_spine(panel)
    tier = tiers.select("sku_category", "sale_amount")
    return (panel.join(spine, "date").join(tier, "sku_category", "left")
            .select("sku_category", "date", "sales", "trend", "onpromotion",
                    *calendar_columns(F.col("date")), F.col("sale_amount").cast("int")))


def future_design(future_kept: DataFrame, train_dates: int, tiers: DataFrame,
                  restart_trend: bool = False) -> DataFrame:
    """The training features for forecast dates.

    The trend continues after ``train_dates``, the last training index (``restart_trend`` makes it
    start again at 1 instead); tiers come from training, null for new categories.
    """
    rows = future_kept.groupBy(*SERIES_DAY).agg(F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"))
    spine = date_spine(future_kept, 0 if restart_trend else train_dates)
    tier = tiers.select("sku_category", "sale_amount")
    return (rows.join(spine, "date").join(tier, "sku_category", "left")
            .select("sku_category", "date", "trend", "onpromotion",
                    *calendar_columns(F.col("date")), F.col("sale_amount").cast("int")))


def temporal_split(design: DataFrame, train_end: dt.date, val_start: dt.date) -> DataFrame:
    """Rows up to ``train_end`` tagged train and from ``val_start`` tagged val (both inclusive)."""
    d = F.col("date")
    train = design.where(d <= F.lit(train_end)).withColumn("split", F.lit("train"))
    val = design.where(d >= F.lit(val_start)).withColumn("split", F.lit("val"))
    return train.unionByName(val)


def store_codes(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Store dimension with text attributes coded by first store.

    Codes number each attribute's values 0, 1, ... in order of the smallest
    ``store_id`` carrying them among stores that have sales rows; equal text gets
    one code. Vocabularies have one row per distinct value (a small dimension).
    """
    present = stores.join(sales.select("store_id").distinct(), "store_id", "left_semi")
    coded = present
    for attr in ("geo", "province", "type"):
        vocab = (present.groupBy(attr).agg(F.min("store_id").alias("_first"))
                 .select(attr, (F.row_number().over(Window.orderBy("_first")) - 1).cast("int")
                         .alias(f"{attr}_code")))
        coded = coded.join(vocab, attr, "left")
    return coded.select("store_id", "geo_code", "province_code", "type_code",
                        F.col("group").cast("int").alias("group"))


def store_feature_panel(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """History rows of known stores with the coded store attributes (inner join)."""
    dim = store_codes(sales, stores)
    return sales.join(dim, "store_id").select(
        "row_id", "date", "store_id", "sku_category", "sales", "onpromotion",
        "geo_code", "province_code", "type_code", "group")


def series_audit(sales: DataFrame) -> DataFrame:
    """Gaps, repeats and faulty values of every store and category series, and its longest time without sales.

    Days without a row count as days without sales. Rows are reduced to the days that sell before the days of a series
    are put in order, so a window holds one row per selling day at most.
    """
    sells = F.col("sales") > 0
    days = sales.groupBy(*PAIR, "date").agg(F.count("*").alias("n"), F.count_if(F.col("sales").isNull()).alias("nulls"),
                                            F.count_if(F.col("sales") < 0).alias("negatives"), F.max(F.coalesce(sells, F.lit(False))).alias("sells"))
    series = days.groupBy(*PAIR).agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"), F.sum("n").alias("n"),
        F.sum("nulls").alias("null_rows"), F.sum("negatives").alias("negative_rows"), F.count_if("sells").alias("selling_days"))
    # A run without sales lies between two days that sell, or one of these and an end of the series.
    ends = series.select(*PAIR, F.explode(F.array(F.date_sub("first_day", 1), F.date_add("last_day", 1))).alias("date"))
    marks = days.where("sells").select(*PAIR, "date").union(ends)
    idle_from = F.date_add(F.lag("date").over(Window.partitionBy(*PAIR).orderBy("date")), 1)
    runs = marks.withColumn("idle_from", idle_from).withColumn("idle", F.datediff("date", "idle_from").cast("long")).where("idle > 0")
    longest = runs.groupBy(*PAIR).agg(F.max("idle").alias("longest_idle"), F.min_by("idle_from", F.struct(-F.col("idle"), "idle_from")).alias("idle_from"))
    return series.join(longest, PAIR, "left").select(
        *PAIR, "first_day", "last_day", (F.datediff("last_day", "first_day") + 1 - F.col("days")).alias("missing_days"),
        (F.col("n") - F.col("days")).alias("repeated_rows"), "null_rows", "negative_rows", "selling_days",
        F.coalesce("longest_idle", F.lit(0).cast("long")).alias("longest_idle"), "idle_from")
