"""Score each new user once their first day has closed, while events stream in.

Event time is ``device_timestamp``. The job keeps a watermark = (largest event
time seen in earlier batches and this one) - ``delay``. A user's first day
closes at install + horizon + 1 minute (hours are floored to minutes, so an
event at 24:00:59 still belongs to it). When the watermark passes that moment
the user's first-day rows are turned into features with the batch feature code
and scored once with the saved model and threshold.

State lives in tables under the output folder, each written per micro-batch id
(``rows``: first-day rows kept; ``closed``: users closed, scored or not;
``scored``; ``late``: rows that arrived for an already closed user, counted
instead of silently lost; ``marks``: event-time high marks). A batch reads only
partitions of earlier batches, so a replayed batch rewrites exactly the same
partitions: restarts neither lose nor double-score users. At the end of a
bounded run ``drain`` closes every remaining user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml import classifier as CL
from ..operators.user_features import subscriber_features
from ..session import path_exists, run_dir
from ..tables import USAGE_EVENTS_SCHEMA
from .jobs import cohort_rows, read_stream

USER = "id_for_vendor"
COHORT_COLS = ["row_seq", USER, "device_timestamp", "install_date", "subscription_date",
               "hours_since_install", "hours_to_subscribe", "subscriber", "app_session_id",
               "feature_name", "usage_duration", "accepted", "device", "country"]


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("batch_id") < batch_id)


class FirstDayScorer:
    """Per-batch logic of the streaming scorer (usable from ``foreachBatch``)."""

    def __init__(self, out_dir: str, tiers: DataFrame, trained: CL.TrainedClassifier,
                 delay_seconds: int = 6 * 3600, horizon_hours: float = 24.0, few_users: int = 100_000):
        self.out = out_dir
        self.tiers = tiers
        self.trained = trained
        self.delay = delay_seconds
        self.horizon = horizon_hours
        self.few_users = few_users

    def _path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def process(self, batch: DataFrame, batch_id: int, drain: bool = False) -> None:
        spark = batch.sparkSession
        rows = (cohort_rows(batch, self.horizon)
                .select(F.col("row_seq"), USER, F.col("_ts").alias("device_timestamp"),
                        F.col("_install").alias("install_date"), F.col("_sub").alias("subscription_date"),
                        F.col("_h").alias("hours_since_install"), F.col("_hs").alias("hours_to_subscribe"),
                        "subscriber", "app_session_id", "feature_name", "usage_duration", "accepted",
                        "device", "country"))
        # What is closed at the end of the input gets a number below all others: a resumed stream goes on
        # with the next batch number and must not write over it.
        part = batch_id
        if drain:
            marks = spark.read.parquet(self._path("marks")) if path_exists(spark, self._path("marks")) else None
            part = min(0, (marks.agg(F.min("batch_id")).first()[0] or 0) if marks is not None else 0) - 1
        closed_before = _earlier(spark, self._path("closed"), batch_id)
        if closed_before is not None:
            closed_keys = closed_before.select(USER).distinct()
            late = rows.join(closed_keys, USER, "left_semi")
            rows = rows.join(closed_keys, USER, "left_anti")
        else:
            late = rows.limit(0)
        late.agg(F.count(F.lit(1)).alias("late_rows")).write.mode("overwrite") \
            .parquet(self._path(f"late/batch_id={part}"))
        rows.write.mode("overwrite").parquet(self._path(f"rows/batch_id={part}"))

        marks_before = _earlier(spark, self._path("marks"), batch_id)
        # Event-time high mark of first-day rows (far-off device clocks fall outside the day).
        high = rows.agg(F.max("device_timestamp").alias("high"))
        high.write.mode("overwrite").parquet(self._path(f"marks/batch_id={part}"))
        all_marks = spark.read.parquet(self._path("marks")).where(F.col("batch_id") <= batch_id)
        mark = all_marks.agg(F.max("high")).first()[0]
        if marks_before is None and mark is None and not drain:
            return

        all_rows = spark.read.parquet(self._path("rows")).where(F.col("batch_id") <= batch_id).drop("batch_id")
        close_at = F.timestamp_add("SECOND", F.lit(int(self.horizon * 3600) + 60), F.col("install_date"))
        candidates = all_rows.groupBy(USER).agg(F.max(close_at).alias("_close"))
        if not drain:
            if mark is None:
                return
            watermark = F.timestamp_add("SECOND", F.lit(-self.delay), F.lit(mark))
            candidates = candidates.where(F.col("_close") <= watermark)
        if closed_before is not None:
            candidates = candidates.join(closed_before.select(USER), USER, "left_anti")
        closing = candidates.select(USER)
        closing.write.mode("overwrite").parquet(self._path(f"closed/batch_id={part}"))
        closing = spark.read.parquet(self._path(f"closed/batch_id={part}"))
        # A few users are sent to the events. To find the events of many, Spark would sort all of them with all their
        # columns, so every user gets features and only those of the closing ones are kept.
        few = closing.count() <= self.few_users
        cohort = all_rows.join(F.broadcast(closing), USER, "left_semi") if few else all_rows
        feats = subscriber_features(cohort.select(*COHORT_COLS), self.tiers)
        feats = feats if few else feats.join(closing, USER, "left_semi")
        scored = CL.score(self.trained.final_model(), feats.withColumn(CL.LABEL, F.lit(0)))
        t = self.trained.threshold
        scored.select(USER, "score", F.lit(t).alias("threshold"),
                      (F.col("score") >= F.lit(t)).cast("int").alias("prediction")) \
            .write.mode("overwrite").parquet(self._path(f"scored/batch_id={part}"))


def run_first_day_scoring(spark: SparkSession, events: DataFrame, scorer: FirstDayScorer,
                          drain_at_end: bool = True) -> None:
    """Run the stream to the end of the available input, then optionally drain."""
    q = (events.writeStream.foreachBatch(lambda df, bid: scorer.process(df, bid))
         .option("checkpointLocation", f"{scorer.out}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if drain_at_end:
        last = spark.read.parquet(f"{scorer.out}/marks").agg(F.max("batch_id")).first()[0]
        empty = spark.createDataFrame([], USAGE_EVENTS_SCHEMA)
        scorer.process(empty, (last or 0) + 1, drain=True)


def first_day_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed first-day scoring of ``usage_events`` with the saved classifier."""
    from ..plans import model_jobs
    from ..plans.subscriber_jobs import _tiers

    trained = model_jobs.trained(spark, data_dir)
    out = run_dir(spark, "streaming_first_day_scoring")
    scorer = FirstDayScorer(out, _tiers(spark, data_dir).cache(), trained)
    events = read_stream(spark, data_dir, USAGE_EVENTS_SCHEMA, "usage_events.parquet")
    run_first_day_scoring(spark, events, scorer)
    return spark.read.parquet(f"{out}/scored").drop("batch_id")
