"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    What follows neither repeats the work before it nor depends on one executor's disk.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has the bigint columns ``a`` and ``b``; nulls, repeats and links of a node to
    itself are ignored. Returns ``node`` and ``component``, the smallest node that can be
    reached. Nodes without links are absent, so an empty input gives an empty result.

    Each pass first ties the larger neighbours of a node to the smallest one, then its smaller
    neighbours, until the links are stars. Minima are aggregated before the shuffle and joined
    back, so that the many links of one node can be split among tasks.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = stored(small.select("b", "low").where("b != low").toDF("a", "b")
                       .union(small.select("a", "low").toDF("a", "b")).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
