"""Near-duplicate documents by SimHash: all pairs of fingerprints within a few bits, and their groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.llm.components import connected_components, stored
from cohortcast.llm.words import slices

BITS = 64


def _fingerprint(text: str, words: int, seed: int) -> int:
    from xxhash import xxh64_intdigest

    found = text.encode().lower().split()  # bytes: only A-Z is folded, only ASCII white space splits
    if not found:
        return 0
    n = min(words, len(found))
    joined = b" ".join(found)
    ends = list(accumulate(len(w) + 1 for w in found))
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], seed) for a, b in zip([0, *ends], ends[n - 1:])], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every document.

    A bit is 1 if it is set in over half of the XXH64 hashes of the text's runs of ``words``
    words, repeats included. A shorter text is one run; a text without words, or null, has 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [_fingerprint(text.as_py() or "", words, seed) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _spanning_links(a: np.ndarray, b: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the first of its component, in place of all links ``a``-``b``."""
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new][label]
        if np.array_equal(new, label):
            break
        label = new
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def close_links(prints: DataFrame, radius: int = 4, tile: int = 2048) -> DataFrame:
    """Links that connect all ``fingerprint`` values at most ``radius`` bits apart.

    ``prints`` has distinct fingerprints with a ``node`` number each. Returns ``a``, ``b``: not every
    close pair, but enough links that the same nodes are connected.

    The bits are cut into ``radius + 2`` blocks. Two close fingerprints agree on at least two blocks, so
    only fingerprints that share two blocks meet. Those are sorted by population count and cut into
    tiles; tiles whose counts differ by more than ``radius`` are skipped, and all others are
    compared in full by exclusive-or and bit counts. The work of one task is bounded by the tile
    size however many fingerprints share their blocks.
    """
    limits = [BITS * i // (radius + 2) for i in range(radius + 3)]
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(limits, limits[1:])]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (x | y for x, y in combinations(blocks, 2))]
    shared = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                                 for i, m in enumerate(masks)))).alias("key")
    order = Window.partitionBy("key").orderBy("ones", "fingerprint")
    tiles = (prints.select(shared, "fingerprint", "node", F.bit_count("fingerprint").alias("ones"))
             .withColumn("tile", F.floor((F.row_number().over(order) - 1) / tile))
             .groupBy("key", "tile")
             .agg(F.min("ones").alias("low"), F.max("ones").alias("high"),
                  F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes")))
    alone = tiles.where("size(prints) > 1").select("prints", "nodes", F.lit(None).cast("array<long>").alias("prints2"),
                                                   F.lit(None).cast("array<long>").alias("nodes2"))
    full = tiles.where((F.size("prints") == tile) | (F.col("tile") > 0))
    left, right = full.alias("l"), full.alias("r")
    across = (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.tile") < F.col("r.tile"))
                        & (F.col("r.low") - F.col("l.high") <= radius))
              .select("l.prints", "l.nodes", F.col("r.prints").alias("prints2"), F.col("r.nodes").alias("nodes2")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for x, n, y, m in zip(*(batch[c] for c in ("prints", "nodes", "prints2", "nodes2"))):
                one, nodes = x.values.to_numpy(), n.values.to_numpy()
                other = y.values.to_numpy() if y.is_valid else one
                a, b = np.nonzero(np.bitwise_count(one[:, None].view(np.uint64) ^ other.view(np.uint64)) <= radius)
                if y.is_valid:
                    b, nodes = b + len(one), np.concatenate([nodes, m.values.to_numpy()])
                if len(a) > (0 if y.is_valid else len(one)):
                    found.append(_spanning_links(a, b, nodes))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return alone.union(across).mapInArrow(compared, "a long, b long")


def near_duplicates(documents: DataFrame, radius: int = 4, words: int = 4) -> DataFrame:
    """Fingerprint and group of every document.

    ``documents`` needs ``doc_id`` (not null) and ``text``; other columns are ignored. Documents whose
    fingerprints differ in at most ``radius`` bits are linked, and ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document itself included. Texts without words share the
    fingerprint 0 and are linked like any other. Repeated rows are returned as often as they come;
    an empty table gives an empty result.
    """
    found = stored(fingerprints(documents, words), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    groups = connected_components(close_links(distinct, radius))
    classes = (distinct.join(groups, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return found.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
