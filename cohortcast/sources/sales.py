"""Sales inputs: key checks, quarantine and the typed-table ingest job.

History and forecast rows are usable when their date, store and category keys
are set and the store exists in the store table; other rows go to a quarantine
output with their values unchanged. Repeated keys and odd sales values (zero,
negative, null) are kept: deciding about them is the panel's job, not ingest's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_by_keys(rows: DataFrame, stores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with valid keys and a known store, the rest).

    One left join against the store keys marks each row,
    so every input row lands in exactly one output.
    """
    known = stores.select("store_id").distinct().withColumn("_known", F.lit(True))
    marked = rows.join(known, "store_id", "left")
    ok = (F.col("date").isNotNull() & F.col("store_id").isNotNull()
          & F.col("sku_category").isNotNull() & F.col("_known").isNotNull())
    cols = rows.columns
    return marked.where(ok).select(*cols), marked.where(~ok).select(*cols)


def ingest_sales(spark: SparkSession, history: DataFrame, future: DataFrame, stores: DataFrame,
                 out_dir: str) -> dict[str, str]:
    """Write typed history, future and store tables plus quarantines under ``out_dir``."""
    paths = {}
    for name, rows in (("history", history), ("future", future)):
        good, bad = split_by_keys(rows, stores)
        paths[name] = f"{out_dir}/{name}"
        paths[f"{name}_quarantine"] = f"{out_dir}/{name}_quarantine"
        good.write.mode("overwrite").parquet(paths[name])
        bad.write.mode("overwrite").parquet(paths[f"{name}_quarantine"])
    paths["stores"] = f"{out_dir}/stores"
    stores.write.mode("overwrite").parquet(paths["stores"])
    return paths
