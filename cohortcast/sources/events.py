"""App event log: typed parsing, quarantine and the batch ingest job.

The raw log keeps its three times as text. ``typed_events`` turns them into
``timestamp_ntz`` (same wall clock, no zone shift) and ``split_parsed`` separates
rows that can be used from rows that must be quarantined. Everything else is
copied unchanged: case, spaces and Unicode in text columns stay as logged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import parse_wallclock
from ..tables import USAGE_EVENTS_SCHEMA

EVENT_COLUMNS = [f.name for f in USAGE_EVENTS_SCHEMA.fields]
TIME_COLUMNS = ("device_timestamp", "install_date", "subscription_date")


def with_values(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns``, each worked out once per row.

    Spark repeats the expression of an ordinary column in every filter that uses it, but not one that a generator returns.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Add ``_ts``, ``_install``, ``_sub`` parsed times and ``_sub_ok`` to raw events.

    ``_sub_ok`` is true when the subscription time is null or parses.
    """
    return (with_values(raw, parse_wallclock("device_timestamp").alias("_ts"), parse_wallclock("install_date").alias("_install"),
                        parse_wallclock("subscription_date").alias("_sub"))
            .withColumn("_sub_ok", F.col("subscription_date").isNull() | F.col("_sub").isNotNull()))


def typed_columns(df: DataFrame) -> DataFrame:
    """Project a frame from ``with_parsed_times`` to the typed event schema."""
    cols = []
    for name in EVENT_COLUMNS:
        if name == "device_timestamp":
            cols.append(F.col("_ts").alias(name))
        elif name == "install_date":
            cols.append(F.col("_install").alias(name))
        elif name == "subscription_date":
            cols.append(F.col("_sub").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def split_parsed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows whose three times are usable, raw rows to quarantine).

    A row is usable when its event and install times parse and its subscription
    time is null or parses. Together the two outputs hold every input row once.
    """
    parsed = with_parsed_times(raw)
    ok = F.col("_ts").isNotNull() & F.col("_install").isNotNull() & F.col("_sub_ok")
    good = typed_columns(parsed.filter(ok))
    bad = parsed.filter(~ok | ok.isNull()).select(*EVENT_COLUMNS)
    return good, bad


@dataclass
class IngestResult:
    table_path: str
    quarantine_path: str
    rows_written: int
    rows_quarantined: int


def ingest_events(spark: SparkSession, raw: DataFrame, out_dir: str) -> IngestResult:
    """Write the typed event table and its quarantine under ``out_dir``.

    Each output is written by its own pass over the input; counts are read back from the written files, which is cheap
    for Parquet and exact.
    """
    good, bad = split_parsed(raw)
    table_path = f"{out_dir}/usage_events_typed"
    quarantine_path = f"{out_dir}/usage_events_quarantine"
    good.write.mode("overwrite").parquet(table_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    written = spark.read.parquet(table_path).count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return IngestResult(table_path, quarantine_path, written, quarantined)
