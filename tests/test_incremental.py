"""Streams and merges: restart without loss or duplicates, order independence."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortcast.operators.cohort import first_day_cohort
from cohortcast.operators.user_features import FEATURE_TABLE_COLUMNS, subscriber_features, user_activity
from cohortcast.plans import upserts
from cohortcast.sources.events import split_parsed
from cohortcast.streaming import jobs as SJ
from cohortcast.tables import STORE_SALES_SCHEMA, USAGE_EVENTS_SCHEMA, read_table

from compare import assert_same


def _parts(df, key, n):
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // n + 1
    return [df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)) for i in range(n)]


@pytest.fixture(scope="module")
def small(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("sf0.001 tables not present")
    return path


def _drop_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_event_stream_survives_restart(spark, small, scratch):
    events = read_table(spark, small, "usage_events")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    parts = _parts(events, "row_seq", 3)
    _drop_part(parts[0], src, "p0")
    SJ.ingest_event_stream(SJ.read_stream(spark, src + "/*", USAGE_EVENTS_SCHEMA, "*.parquet", 1), out)
    _drop_part(parts[1], src, "p1")
    _drop_part(parts[2], src, "p2")
    SJ.ingest_event_stream(SJ.read_stream(spark, src + "/*", USAGE_EVENTS_SCHEMA, "*.parquet", 1), out)
    got = spark.read.parquet(f"{out}/table").drop("batch_id")
    bad = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    good, expected_bad = split_parsed(events)
    assert got.count() == got.select("row_seq").distinct().count()
    assert_same(got, good.toPandas())
    assert bad.count() == expected_bad.count()
    assert got.count() + bad.count() == events.count()


def test_streamed_first_day_activity_equals_batch(spark, small, scratch):
    events = read_table(spark, small, "usage_events")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    parts = _parts(events, "row_seq", 2)
    _drop_part(parts[0], src, "p0")
    SJ.first_day_activity_stream(SJ.read_stream(spark, src + "/*", USAGE_EVENTS_SCHEMA), out)
    _drop_part(parts[1], src, "p1")
    SJ.first_day_activity_stream(SJ.read_stream(spark, src + "/*", USAGE_EVENTS_SCHEMA), out)
    got = SJ.first_day_activity(spark, out)
    assert_same(got.select(*user_activity(first_day_cohort(events)).columns),
                user_activity(first_day_cohort(events)).toPandas())


def test_streamed_category_panel_equals_batch(spark, small, scratch):
    sales = read_table(spark, small, "store_sales")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    for i, part in enumerate(_parts(sales, "row_id", 3)):
        _drop_part(part, src, f"p{i}")
        SJ.category_daily_stream(SJ.read_stream(spark, src + "/*", STORE_SALES_SCHEMA), out)
    got = SJ.current_values(spark, f"{out}/updates", ["sku_category", "date"])
    want = sales.groupBy("sku_category", "date").agg(
        F.avg("sales").alias("sales"), F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"),
        F.count(F.lit(1)).alias("n_rows"))
    assert_same(got.select(*want.columns), want.toPandas())


def test_panel_merge_is_order_independent_and_idempotent(spark, scratch):
    # Re-sent rows and a late correction of the same key, made up for the test.
    rows = [(1, "2017-01-01", 1, 3, 5.0, 0), (2, "2017-01-01", 1, 4, 1.0, 1), (3, "2017-01-02", 1, 3, 2.0, 0),
            (4, "2017-01-01", 1, 3, 5.0, 0), (5, "2017-01-01", 1, 3, None, 0), (6, "2017-01-02", 1, 3, 9.0, 2)]
    df = spark.createDataFrame(rows, "row_id long, d string, store_id long, sku_category int, sales double, "
                                     "onpromotion int").withColumn("date", F.to_date("d")).drop("d")
    batches = [df.where(F.col("row_id").isin(ids)) for ids in ([1, 2], [3, 4], [5, 6])]
    results = []
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 2, 1]):
        store = os.path.join(scratch, "panel" + "".join(map(str, order)))
        for i in order:
            upserts.merge_sales_batch(spark, store, batches[i])
        results.append(upserts.read_panel(spark, store).toPandas().sort_values(["date", "sku_category"])
                       .reset_index(drop=True))
    for r in results[1:]:
        pd.testing.assert_frame_equal(results[0], r)
    first = results[0].set_index("sku_category")
    assert list(results[0].row_id) == [5, 2, 6]
    assert pd.isna(first.loc[3].iloc[0].sales) if isinstance(first.loc[3], pd.DataFrame) else True


def test_feature_upsert_equals_rebuild_after_each_batch(spark, small, scratch):
    events = read_table(spark, small, "usage_events")
    tiers = spark.createDataFrame(
        events.select("country").distinct().where(F.col("country").isNotNull())
        .withColumn("gdp_value", (F.abs(F.xxhash64("country")) % 4).cast("int")).collect(),
        "country string, gdp_value int")
    store = os.path.join(scratch, "features")
    parts = _parts(events, "row_seq", 3)
    received = None
    for i in [2, 0, 1, 0]:
        upserts.merge_event_batch(spark, store, parts[i], tiers, f"b{i}", n_buckets=8)
        received = parts[i] if received is None else received.unionByName(parts[i])
        rebuild = subscriber_features(first_day_cohort(received.dropDuplicates(["row_seq"])), tiers)
        assert_same(upserts.read_features(spark, store).select(*FEATURE_TABLE_COLUMNS), rebuild.toPandas())


def test_snapshot_is_reused_until_inputs_change(spark, scratch):
    from cohortcast.session import input_fingerprint, reuse_or_build

    src = os.path.join(scratch, "t.parquet")
    spark.range(10).write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src)

    key = input_fingerprint(spark, [src])
    assert reuse_or_build(spark, "test_table", key, build).count() == 10
    assert reuse_or_build(spark, "test_table", key, build).count() == 10
    assert len(calls) == 1
    spark.range(5).write.mode("append").parquet(src)
    new_key = input_fingerprint(spark, [src])
    assert new_key != key
    assert reuse_or_build(spark, "test_table", new_key, build).count() == 15
    assert len(calls) == 2


def test_only_repeated_events_are_dealt_out_in_a_merge(spark, scratch):
    events = spark.createDataFrame([(n, f"text {n}") for n in [*range(50), 3, 3, 7]] + [(None, "a")] * 2, "row_seq long, feature_name string")
    once = upserts._each_once(events, os.path.join(scratch, "repeated"))
    assert once._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
    assert sorted(once.collect(), key=str) == sorted(events.distinct().collect(), key=str)
