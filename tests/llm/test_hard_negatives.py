"""Hard negatives against a brute-force search, and Strassen's product against NumPy's."""

import math
import os

import numpy as np
import pytest

from cohortcast.llm.hard_negatives import hard_negatives, strassen
from cohortcast.llm.jobs import embedding_hard_negatives

SCHEMA = "vec_id long, label long, vector array<long>, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 65, 47), (130, 64, 201), (40, 0, 40)])
@pytest.mark.parametrize("largest", [9, 1 << 28])
def test_strassen_is_exact(shape, largest):
    rng = np.random.default_rng(shape[0])
    a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
    assert np.array_equal(strassen(a, b, leaf=8), a @ b)


def brute_force(rows, anchors, positives=5, negatives=3):
    """``rows`` are (id, label, vector); anchors are told by ``anchors(id)``."""
    found = []
    for anchor, label, vector in rows:
        if not anchors(anchor):
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, other, v in rows)
        same = [(-s, i) for s, i, other in scored if other == label and i != anchor][:positives]
        for score, positive in same:
            inside = [(i, -s) for s, i, other in scored if other != label and 50 * score <= -100 * s <= 95 * score]
            found += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(inside[:negatives], 1)]
    return sorted(found)


def test_small_groups_with_ties_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 3)), [int(x) for x in rng.integers(-3, 6, 5)]) for i in range(300)]
    df = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA)
    found = hard_negatives(df, df.where("vec_id % 10 = 0"), group_rows=40, tile=16)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = [(0, 1, [2, 0], "a"), (1, 1, [10], None), (2, 2, [8, 5], "b"), (2, 2, [8, 5], "b"), (3, None, [9, 9], "c"), (4, 2, None, "d"),
            (None, 2, [9, 1], "e"), (0, 1, [2, 0], "a")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(df, df.where("vec_id = 0"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 20, 16), (0, 1, 2, 2, 20, 16)]
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0
    assert hard_negatives(df, df.limit(0)).count() == 0


def test_whole_table_equals_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = []
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows.append((r.vec_id, label, [math.floor(256 * x) for x in r.embedding]))
    found = sorted(map(tuple, embedding_hard_negatives(spark, folder).collect()))
    assert found and found == brute_force(rows, lambda i: i % 50 == 0)
