"""Fixity of replicated web archives: WARC records, and hash trees that show where replicas differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.components import stored

RANGE_BYTES, FANOUT, LEVELS = 1 << 16, 16, 5


def warc_records(pages: DataFrame, pages_per_archive: int = 500) -> DataFrame:
    """The pages as WARC response records in archives: ``archive``, ``offset``, ``length``, ``record`` (bytes).

    ``pages`` needs ``page_id`` (not null), ``url`` and ``html``; other columns are ignored. Pages with
    neighbouring ids share an archive, in the order of their ids. A null url or text is empty.
    """
    body = F.coalesce(F.col("html"), F.lit(""))
    header = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"),
                      F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                      F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(F.floor(F.col("page_id") / pages_per_archive).alias("archive"), "page_id",
                           F.concat(header, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    length = F.octet_length("record").cast("long")
    return records.select("archive", F.coalesce(F.sum(length).over(before), F.lit(0)).alias("offset"), length.alias("length"), "record")


def hash_tree(records: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Hash tree of every archive: ``archive``, ``level``, ``place``, ``length``, ``hash``, ``record_id``.

    Level 0 holds the records, placed by offset, with the ids in their headers. Level 1 hashes the records that start in each range of
    ``range_bytes``, in order and with their offsets; each further level hashes ``fanout`` neighbouring
    ranges, so a node's size is bounded. The last level holds the archives' roots, one for each
    ``range_bytes * fanout ** (levels - 1)`` bytes.
    """
    level = stored(records.select("archive", F.lit(0).alias("level"), F.col("offset").alias("place"), "length", F.sha2("record", 256).alias("hash"),
                                  F.regexp_extract(F.substring("record", 1, 1000).cast("string"), "WARC-Record-ID: <([^>]*)>", 1).alias("record_id")),
                   "hash_tree")
    tree = level
    for number in range(1, levels + 1):
        child = F.concat_ws(":", "place", "length", "hash")
        level = (level.groupBy("archive", F.floor(F.col("place") / (range_bytes if number == 1 else fanout)).alias("place"))
                 .agg(F.sum("length").alias("length"), F.sha2(F.concat_ws("\n", F.transform(F.array_sort(F.collect_list(
                     F.struct("place", child.alias("line")))), lambda x: x["line"])), 256).alias("hash"))
                 .select("archive", F.lit(number).alias("level"), "place", "length", "hash", F.lit(None).cast("string").alias("record_id")))
        tree = tree.union(level)
    return stored(tree, "hash_tree")


def differing_records(tree: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Records that differ between two replicas' hash trees.

    Roots are compared first, and below them only the branches whose hashes differ. There, records with equal hashes
    are matched wherever they lie, as a lost record moves all behind it up; the rest are matched by their
    ids, or by their place where a damaged header has no id. Returns ``archive``, ``offset`` (in the replica if it is only there), ``length`` and ``problem``: ``changed``, ``missing``
    (not in the replica) or ``added`` (only there). Of repeated records, as many match as both sides have. Equal or empty
    replicas give no rows.
    """
    suspects = None
    for level in range(levels, 0, -1):
        sides = []
        for side, name in ((tree, "hash"), (replica, "other_hash")):
            nodes = side.where(F.col("level") == level).select("archive", "place", F.col("hash").alias(name))
            if suspects is not None:
                nodes = nodes.withColumn("parent", F.floor(F.col("place") / fanout)).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        found = sides[0].join(sides[1], ["archive", "place"], "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))
        suspects = stored(found.select("archive", F.col("place").alias("parent")), "fixity")

    def numbered(records: DataFrame, by: str) -> DataFrame:
        return records.withColumn("number", F.row_number().over(Window.partitionBy("archive", by).orderBy("place")))

    ours, theirs = (numbered(side.where("level = 0").withColumn("parent", F.floor(F.col("place") / range_bytes))
                             .join(suspects, ["archive", "parent"], "left_semi"), "hash") for side in (tree, replica))
    same = ["archive", "hash", "number"]
    rest = [stored(a.join(b.select(*same), same, "left_anti").select("archive", "place", "length", "record_id"), "fixity")
            for a, b in ((ours, theirs), (theirs, ours))]

    def named(side: DataFrame, other: DataFrame) -> DataFrame:
        there = other.groupBy("archive", "place").agg(F.max("record_id").alias("id_there"))
        return side.join(there, ["archive", "place"], "left").withColumn(
            "record_id", F.when(F.col("record_id") == "", F.coalesce("id_there", "record_id")).otherwise(F.col("record_id")))

    left, right = numbered(named(rest[0], rest[1]), "record_id"), numbered(named(rest[1], rest[0]), "record_id")
    both = left.alias("a").join(right.alias("b"), ["archive", "record_id", "number"], "full")
    problem = F.when(F.col("b.place").isNull(), "missing").when(F.col("a.place").isNull(), "added").otherwise("changed")
    return both.select("archive", F.coalesce("a.place", "b.place").alias("offset"), F.coalesce("a.length", "b.length").alias("length"), problem.alias("problem"))
