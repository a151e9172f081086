"""The exact search against every inner product worked out one by one."""

import numpy as np
import pytest

from hierloom.llm import ball_tree
from hierloom.llm.ball_tree import largest_inner_products


def every_product(rows, k):
    whole = [(i, [int(np.floor(1024 * x)) for x in np.asarray(v, "float32").astype(float)]) for i, v in rows
             if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for query, mine in whole:
        if query % 10 == 0:
            others = sorted((-sum(a * b for a, b in zip(mine, v)), i) for i, v in whole if i != query and len(v) == len(mine))
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(1 << 14, 1 << 13), (40, 7)])
def test_finds_what_a_full_comparison_finds(spark, monkeypatch, sizes):
    for name, size in zip(("SHARD_ROWS", "QUERY_ROWS"), sizes):
        monkeypatch.setattr(ball_tree, name, size)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.1, size=8)).tolist()) for i in range(900)]
    rows += [(i, [0.5] * 8) for i in range(900, 1300)]  # one vector many times: ties go to the smaller id
    rows += [(1500, None), (1510, [None] * 8), (1520, [float("nan")] * 8), (1530, [float("inf")] + [0.0] * 7), (None, [1.0] * 8),
             (1540, [1.0, 2.0]), (1541, [2.0, 1.0]), (1550, []), (1560, [0.0] * 8), (7, [0.25] * 8)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string").coalesce(1)
    found = largest_inner_products(vectors, vectors.where("vec_id % 10 = 0"), k=5)
    assert sorted(map(tuple, found.collect())) == every_product(rows, 5)


def test_no_vectors_no_results(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert largest_inner_products(vectors, vectors).collect() == []
