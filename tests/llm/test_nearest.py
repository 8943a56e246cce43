"""The block matrix join against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from hoopflow.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("block", [7, 4096])
def test_nearest_match_brute_force(spark, block):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(150, 24)).astype(np.float32)
    rows[40:60] = rows[3]  # ties
    rows[70] = rows[3] * 2
    odd = [(900, None, "x"), (901, [], None), (902, [0.0] * 24, None), (903, [None] + [1.0] * 23, None), (904, [float("nan")] * 24, None), (905, [float("inf")] * 24, None), (906, [1.0, 2.0], None)]
    vectors = spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(rows)] + odd, SCHEMA)
    got = {}
    for row in nearest(vectors, vectors.where("vec_id % 10 = 0 OR vec_id > 899"), 5, block, 3).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    wide = rows.astype(np.float64)
    norms = np.sqrt((wide * wide).sum(axis=1))
    assert set(got) == set(range(0, 150, 10))
    for query, found in got.items():
        scores = (wide * wide[query]).sum(axis=1) / (norms * norms[query])
        order = [i for i in sorted(range(150), key=lambda i: (-round(scores[i], 12), i)) if i != query][:5]
        assert [score for _, _, score in found] == pytest.approx([scores[i] for i in order], abs=1e-12)
        assert [rank for rank, _, _ in found] == [1, 2, 3, 4, 5]
        if query not in (40, 50, 70):
            assert [vec_id for _, vec_id, _ in found] == order


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [1.0, 1.0], None), (2, [1.0, 1.0], None)], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest(vectors, vectors).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert nearest(vectors.limit(0), vectors).collect() == []
