"""Exact hard-negative mining: products of integer vectors tile by tile, and the best of each kind kept."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.components import stored

_NONE = np.iinfo(np.int64).min + 1


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of small blocks: in floating point where every partial sum is an exact integer there."""
    largest = [max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven half-size products.

    Odd sides are padded with zeros; blocks with a side of ``leaf`` or less are multiplied directly. All
    additions are of 64-bit integers, which wrap around, so the result is exact whenever it fits
    in 64 bits itself.
    """
    m, k, n = a.shape[0], a.shape[1], b.shape[1]
    if min(m, k, n) <= leaf:
        return _product(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Heaps:
    """The best ``size`` scores of many queries with the ids they belong to; equal scores keep their order of arrival."""

    def __init__(self, shape: tuple[int, ...], size: int):
        self.scores = np.full((*shape, size), _NONE)
        self.ids = np.zeros((*shape, size), np.int64)

    def merge(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in further scores, ``_NONE`` where there is none."""
        scores, ids = np.concatenate([self.scores, scores], -1), np.concatenate([self.ids, ids], -1)
        best = np.argsort(-scores, axis=-1, kind="stable")[..., :self.scores.shape[-1]]
        self.scores, self.ids = np.take_along_axis(scores, best, -1), np.take_along_axis(ids, best, -1)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones padded with zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.combine_chunks().flatten().to_numpy()
    return out


def _tiles(anchors: pa.Table, rows: pa.Table, tile: int):
    """Scores of all anchors against ``tile`` rows at a time, in order of their ids, with those rows' ids and labels."""
    width = max(int(np.max(t["vector"].combine_chunks().value_lengths().to_numpy(), initial=0)) for t in (anchors, rows))
    left = _matrix(anchors["vector"], width)
    rows = rows.sort_by("vec_id")
    for at in range(0, len(rows), tile):
        part = rows.slice(at, tile)
        ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
        yield strassen(left, np.ascontiguousarray(_matrix(part["vector"], width).T)), ids, labels


def _found(columns: dict[str, np.ndarray], heaps: Heaps) -> pa.Table:
    kept = heaps.scores != _NONE
    size = kept.shape[-1]
    return pa.table({**{name: np.repeat(values.reshape(-1), size)[kept.reshape(-1)] for name, values in columns.items()},
                     "id": heaps.ids[kept], "score": heaps.scores[kept]})


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   group_rows: int = 8192, tile: int = 2048) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within a window of scores.

    Both tables need ``vec_id`` and ``label`` (long) and ``vector`` (array of long); other columns are ignored. A
    score is the inner product with the anchor, exact as long as it fits in 64 bits; shorter vectors
    are padded with zeros. Higher scores come first, then smaller ids. An anchor's positives are the first
    ``positives`` other rows of its label. For each, the first ``negatives`` rows of other labels are returned whose
    score is from ``low`` to ``high`` percent of the positive's. Fewer are returned where there are fewer.

    Rows with a null in any of the three columns take no part. A row with the anchor's own id is never
    its positive. Repeated rows count as often as they come, but anchors with the same id are one:
    the one with the smallest label and vector. Empty tables give an empty result.

    The anchors are a query set that meets all rows in blocks: both are dealt into groups of about
    ``group_rows``, each pair of groups is one bounded task, and only the best scores leave it.
    """
    rows = stored(rows.select("vec_id", "label", "vector").dropna(), "vectors")
    anchors = stored(anchors.select("vec_id", "label", "vector").dropna().groupBy("vec_id")
                     .agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector"), "anchors")
    row_groups, anchor_groups = (max(1, -(-table.count() // group_rows)) for table in (rows, anchors))

    def dealt(table: DataFrame, own: str, groups: int, other: str, copies: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(groups)), other: F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))})

    def met(queries: DataFrame, best, schema: str) -> DataFrame:
        left = dealt(queries, "anchor_group", anchor_groups, "row_group", row_groups)
        right = dealt(rows, "row_group", row_groups, "anchor_group", anchor_groups)
        keys = [F.col(name).cast("long") for name in ("anchor_group", "row_group")]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best, schema)

    def best_positives(queries: pa.Table, others: pa.Table) -> pa.Table:
        ids, labels = queries["vec_id"].to_numpy(), queries["label"].to_numpy()
        heaps = Heaps((len(ids),), positives)
        for scores, row_ids, row_labels in _tiles(queries, others, tile):
            scores[(labels[:, None] != row_labels) | (ids[:, None] == row_ids)] = _NONE
            heaps.merge(scores, np.broadcast_to(row_ids, scores.shape))
        return _found({"anchor_id": ids}, heaps)

    def best_in_windows(queries: pa.Table, others: pa.Table) -> pa.Table:
        ids, labels = queries["vec_id"].to_numpy(), queries["label"].to_numpy()
        wanted = _matrix(queries["scores"], positives)
        missing = np.arange(positives) >= queries["scores"].combine_chunks().value_lengths().to_numpy()[:, None]
        # Whole hundreds and the rest apart, so that no product passes 64 bits.
        least = wanted // 100 * low - (-(wanted % 100 * low) // 100)
        most = wanted // 100 * high + wanted % 100 * high // 100
        heaps = Heaps(wanted.shape, negatives)
        for scores, row_ids, row_labels in _tiles(queries, others, tile):
            scores[labels[:, None] == row_labels] = _NONE
            order = np.argsort(-scores, axis=1, kind="stable")
            scores = np.pad(np.take_along_axis(scores, order, 1), ((0, 0), (0, negatives)), constant_values=_NONE)
            order = np.pad(order, ((0, 0), (0, negatives)))
            for j in range(positives):
                at = (scores[:, :-negatives] > most[:, j, None]).sum(axis=1)[:, None] + np.arange(negatives)
                inside = np.take_along_axis(scores, at, 1)
                inside[(inside < least[:, j, None]) | missing[:, j, None]] = _NONE
                heaps_ids = row_ids[np.take_along_axis(order, at, 1)]
                window = Heaps((len(ids),), negatives)
                window.scores, window.ids = heaps.scores[:, j], heaps.ids[:, j]
                window.merge(inside, heaps_ids)
                heaps.scores[:, j], heaps.ids[:, j] = window.scores, window.ids
        place = np.broadcast_to(np.arange(1, positives + 1, dtype=np.int32), wanted.shape)
        return _found({"anchor_id": np.repeat(ids, positives), "place": place}, heaps)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = stored(met(anchors, best_positives, "anchor_id long, id long, score long")
                   .withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives), "positives")
    scores = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).getField("score").alias("scores"))
    queries = anchors.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    window = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    hard = (met(queries, best_in_windows, "anchor_id long, place int, id long, score long")
            .withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= negatives))
    return (hard.join(found.select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
