"""Nearest vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlake.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, row string, code int"


def nearest_by_hand(rows, queries, neighbours):
    found = {}
    for query in queries:
        scored = sorted((-float((np.array(v) * np.array(rows[query][1])).sum()), name) for i, (name, v) in enumerate(rows) if i != query and len(v) == len(rows[query][1]))
        found[rows[query][0]] = [name for _, name in scored[:neighbours]]
    return found


@pytest.mark.parametrize("block_values", [4 << 20, 2000])
def test_neighbours_match_brute_force(spark, monkeypatch, block_values):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", block_values)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(30, 48))
    vectors = [centres[i % 30] * draw.uniform(0.2, 5) + draw.normal(scale=0.4, size=48) for i in range(900)]
    # Two hundred copies of the longest vector tie with each other.
    vectors[20] = 50 * vectors[20]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate([*vectors, *[vectors[20]] * 200])]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(7)
    found = {}
    for r in vector_search.nearest_vectors(spark, table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
        assert r.score == pytest.approx(np.dot(rows[r.query_id][1], rows[r.vec_id][1]), rel=1e-12)
    expected = nearest_by_hand(rows, range(0, len(rows), 20), 20)
    assert found.keys() == expected.keys()
    shared = [len(set(found[q]) & set(expected[q])) for q in expected]
    assert np.mean(shared) / 20 > 0.97
    assert found[20] == expected[20] == [*range(900, 920)]


def test_vectors_that_take_no_part(spark):
    odd = [None, [], [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("inf"), 1.0], [1.0, 2.0, 3.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate([*odd, [1.0, 0.0], [1.0, 1.0], [-1.0, 0.0], [1.0, 1.0]])] + [(None, [5.0, 5.0], "x", 1), (8, [1.0, 1.0], "x", 1)]
    found = vector_search.nearest_vectors(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(0, 6, 7, 8), neighbours=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found if r.query_id == 7] == [(7, 1, 8, 1.0), (7, 2, 8, 1.0), (7, 3, 10, 1.0)]
    # Both rows with id 8 ask, and each finds the other.
    assert sorted((r.rank, r.vec_id) for r in found if r.query_id == 8) == [(1, 8), (1, 8), (2, 10), (2, 10), (3, 7), (3, 7)]
    assert {r.query_id for r in found} == {7, 8}
    assert vector_search.nearest_vectors(spark, spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
