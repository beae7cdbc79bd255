"""Merging batches into stored tables: the sales panel and the user feature table.

Both stores are written as immutable snapshots (or immutable batch partitions)
plus a small pointer file naming the current snapshot. A merge writes a new
snapshot next to the old one and then moves the pointer, so a failure part-way
leaves the previous snapshot current, and re-applying a batch yields the same
table. Nothing is deleted in place.

* Sales panel: one row per (store, category, date); the row with the largest
  ``row_id`` wins, so late corrections replace earlier values whatever the order
  in which batches arrive. Only months touched by the batch are recomputed; the
  other month partitions are copied over without a shuffle.
* User features: events are kept per batch and per user bucket (a hash of the
  user key); a batch recomputes the features of the buckets it touches from all
  their events (duplicates of a ``row_seq`` collapse) and carries other buckets
  over. The table therefore always equals a full rebuild over the events seen.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cohort import first_day_cohort
from ..operators.user_features import FEATURE_TABLE_COLUMNS, subscriber_features
from ..session import read_text, write_text

PANEL_KEY = ["store_id", "sku_category", "date"]
PANEL_VALUES = ["sales", "onpromotion", "row_id"]
DEFAULT_BUCKETS = 64


def _current(spark: SparkSession, store: str) -> str | None:
    v = read_text(spark, f"{store}/CURRENT")
    return v.strip() if v else None


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.date_trunc("month", F.col("date")).cast("date"))


def _latest_per_key(rows: DataFrame) -> DataFrame:
    best = F.max_by(F.struct(*PANEL_VALUES), F.col("row_id"))
    return rows.groupBy(*PANEL_KEY).agg(best.alias("_v")).select(
        *PANEL_KEY, *[F.col(f"_v.{c}").alias(c) for c in PANEL_VALUES])


def merge_sales_batch(spark: SparkSession, store: str, batch: DataFrame) -> str:
    """Merge ``batch`` (store_sales rows) into the panel at ``store``; returns the new snapshot."""
    incoming = _latest_per_key(batch.select(*PANEL_KEY, *PANEL_VALUES))
    current = _current(spark, store)
    snapshot = f"{store}/snapshots/{uuid.uuid4().hex}"
    if current is None:
        merged = incoming
    else:
        old = spark.read.parquet(current).drop("month")
        months = [r["month"] for r in _with_month(incoming).select("month").distinct().collect()]
        month = F.date_trunc("month", F.col("date")).cast("date")
        touched = old.where(month.isin(months))
        untouched = old.where(~month.isin(months))
        merged = _latest_per_key(touched.unionByName(incoming)).unionByName(untouched)
    _with_month(merged).write.partitionBy("month").parquet(snapshot)
    write_text(spark, f"{store}/CURRENT", snapshot)
    return snapshot


def read_panel(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(_current(spark, store)).select(*PANEL_KEY, *PANEL_VALUES)


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64(F.col("id_for_vendor")), F.lit(n_buckets)).cast("int")


def _each_once(events: DataFrame, path: str) -> DataFrame:
    """One row per ``row_seq``. Only rows whose number is repeated are dealt out and compared.

    The repeated numbers are written to ``path``, so that the planner knows how few they are.
    """
    events.groupBy("row_seq").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("row_seq").alias("_again")).write.parquet(path)
    again = events.sparkSession.read.schema("_again long").parquet(path)
    same = F.col("row_seq").eqNullSafe(F.col("_again"))
    return events.join(again, same, "left_anti").unionByName(events.join(again, same, "left_semi").dropDuplicates(["row_seq"]))


def merge_event_batch(spark: SparkSession, store: str, batch: DataFrame, tiers: DataFrame,
                      batch_id: str, n_buckets: int = DEFAULT_BUCKETS) -> str:
    """Merge raw event rows into the feature store; returns the new feature snapshot.

    ``batch_id`` names the batch: applying the same id again rewrites the same
    event partition, so a retried batch is not counted twice.
    """
    staged = batch.withColumn("bucket", _bucket(n_buckets))
    staged.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/events/batch_id={batch_id}")
    touched = [r["bucket"] for r in staged.select("bucket").distinct().collect()]
    events = _each_once(spark.read.parquet(f"{store}/events").where(F.col("bucket").isin(touched)).drop("batch_id", "bucket"),
                        f"{store}/repeated/{uuid.uuid4().hex}")
    fresh = subscriber_features(first_day_cohort(events), tiers).withColumn("bucket", _bucket(n_buckets))
    current = _current(spark, store)
    if current is not None:
        kept = spark.read.schema(fresh.schema).parquet(current).where(~F.col("bucket").isin(touched))
        fresh = fresh.unionByName(kept.select(*FEATURE_TABLE_COLUMNS, "bucket"))
    snapshot = f"{store}/features/{uuid.uuid4().hex}"
    fresh.write.partitionBy("bucket").parquet(snapshot)
    write_text(spark, f"{store}/SCHEMA", fresh.schema.json())
    write_text(spark, f"{store}/CURRENT", snapshot)
    return snapshot


def read_features(spark: SparkSession, store: str) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(read_text(spark, f"{store}/SCHEMA")))
    return spark.read.schema(schema).parquet(_current(spark, store)).select(*FEATURE_TABLE_COLUMNS)
