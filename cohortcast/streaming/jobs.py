"""Structured Streaming versions of the incremental jobs.

Every job reads new Parquet files from a folder as a file stream, keeps its
progress in a checkpoint folder under the shared folder, and writes each
micro-batch with ``foreachBatch`` into a partition named by the batch id. A batch
replayed after a failure overwrites its own partition, so output is exactly
once; a stopped job restarted with the same checkpoint resumes where it left.

Aggregating jobs run in update mode and append the changed groups of each batch;
the current value of a group is its row from the latest batch. Nothing is
dropped for lateness: a user's first day is fixed by ``install_date``, not by
arrival, so these aggregations carry no watermark (state grows with the number
of user sessions and their features / category-days, and is kept in RocksDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import hours_between
from ..operators.cohort import DEFAULT_HORIZON_HOURS
from ..session import is_folder, run_dir
from ..sources.events import split_parsed, with_parsed_times, with_values
from ..tables import STORE_SALES_SCHEMA, USAGE_EVENTS_SCHEMA

ACTIVITY_KEYS = ["id_for_vendor", "app_session_id", "feature_name"]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, schema, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of ``folder`` whose names match ``glob``; if a folder has that name, the files in it."""
    if is_folder(spark, f"{folder}/{glob}"):
        folder, glob = f"{folder}/{glob}", "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def ingest_event_stream(events: DataFrame, out_dir: str) -> None:
    """Typed rows to ``out_dir/table``, unparseable rows to ``out_dir/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_parsed(batch)
        good.write.mode("overwrite").parquet(f"{out_dir}/table/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    _run(events.writeStream.foreachBatch(write), f"{out_dir}/_checkpoint")


def cohort_rows(events: DataFrame, horizon: float = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Row-local first-day cohort filter, usable on a stream (no state needed)."""
    p = with_values(with_parsed_times(events).where(F.col("_ts").isNotNull() & F.col("_install").isNotNull()),
                    hours_between("_install", "_ts").alias("_h"), hours_between("_install", "_sub").alias("_hs"))
    keep = ((F.col("_h") >= 0) & (F.col("_h") <= horizon)
            & (F.col("_hs").isNull() | (F.col("_hs") > horizon)))
    return p.where(keep)


def first_day_activity_stream(events: DataFrame, out_dir: str) -> None:
    """First-day totals per user, session and feature, updated per batch, appended to ``out_dir/updates``.

    No state row grows with a user's activity; ``first_day_activity`` adds the totals up per user.
    """
    agg = cohort_rows(events).groupBy(*ACTIVITY_KEYS).agg(
        F.sum("usage_duration").alias("duration"),
        F.sum(F.col("accepted").cast("double")).alias("accepted_sum"),
        F.count("accepted").alias("actions"),
        F.sum(F.col("subscriber").cast("double")).alias("subscriber_sum"),
        F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    _use_rocksdb(events.sparkSession)
    _run(agg.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/_checkpoint")


def first_day_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current first-day totals of every user that ``first_day_activity_stream`` has seen."""
    return current_values(spark, f"{out_dir}/updates", ACTIVITY_KEYS).groupBy("id_for_vendor").agg(
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_usage_time"),
        F.count_distinct("feature_name").alias("num_unique_features"),
        F.count_distinct("app_session_id").alias("num_of_unique_sessions"),
        F.try_divide(F.sum("accepted_sum"), F.sum("actions")).alias("accepted_mean"),
        F.sum("actions").alias("actions_count"),
        (F.sum("subscriber_sum") / F.sum("n_rows")).alias("subscriber_mean"))


def category_daily_stream(sales: DataFrame, out_dir: str) -> None:
    """Daily mean sales and promotions per category, updated per batch."""
    agg = sales.groupBy("sku_category", "date").agg(
        F.avg("sales").alias("sales"), F.avg(F.col("onpromotion").cast("double")).alias("onpromotion"),
        F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")

    _use_rocksdb(sales.sparkSession)
    _run(agg.writeStream.outputMode("update").foreachBatch(write), f"{out_dir}/_checkpoint")


def current_values(spark: SparkSession, updates_path: str, keys: list[str]) -> DataFrame:
    """Latest row per key across the appended update batches."""
    upd = spark.read.parquet(updates_path)
    cols = [c for c in upd.columns if c not in keys and c != "batch_id"]
    latest = upd.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


# ------------------------------------------------------------------ jobs over a table folder

def event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``usage_events`` files into the typed event table; returns the table."""
    out = run_dir(spark, "event_stream_ingest")
    ingest_event_stream(read_stream(spark, data_dir, USAGE_EVENTS_SCHEMA, "usage_events.parquet"), out)
    return spark.read.parquet(f"{out}/table").drop("batch_id")


def streaming_first_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed per-user first-day totals; returns the current value of every user."""
    out = run_dir(spark, "streaming_first_day_activity")
    first_day_activity_stream(read_stream(spark, data_dir, USAGE_EVENTS_SCHEMA, "usage_events.parquet"), out)
    return first_day_activity(spark, out)


def streaming_category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed daily category means; returns the current value of every category-day."""
    out = run_dir(spark, "streaming_category_daily_sales")
    category_daily_stream(read_stream(spark, data_dir, STORE_SALES_SCHEMA, "store_sales.parquet"), out)
    return current_values(spark, f"{out}/updates", ["sku_category", "date"]).select(
        "sku_category", "date", "sales", "onpromotion", "n_rows")


def streaming_first_day_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    from .scoring import first_day_scoring_job

    return first_day_scoring_job(spark, data_dir)

