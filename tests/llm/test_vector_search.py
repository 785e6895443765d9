"""Nearest vectors against a search over all pairs; all vectors are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from riskframe.llm import vector_search
from riskframe.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def all_pairs(rows, k):
    usable = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and len(v) == 8]
    found = []
    for query, a in usable:
        if query % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != query)
            found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def search(spark, rows, k):
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k)
    return sorted(map(tuple, found.collect()))


def made_up_rows(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = [(i + 2 ** 60, (centres[i % 6] + rng.normal(size=8) * 0.3).tolist(), "x") for i in range(count)]
    copies = [(i, rows[3][1], "copy") for i in range(30)]  # ties
    odd = [(None, [0.0] * 8, "x"), (45, None, "x"), (50, [], "x"), (55, [1.0] * 7 + [None], "x"),
           (60, [1.0] * 7 + [float("nan")], "x"), (65, [float("inf")] * 8, "x"), (75, [1.0, 2.0], "x")]
    return rows + copies + odd


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP", 16)
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    rows = made_up_rows(400)
    assert search(spark, rows, 7) == all_pairs(rows, 7)


def test_fewer_rows_than_asked_for(spark):
    rows = made_up_rows(4)
    assert search(spark, rows, 100) == all_pairs(rows, 100)


def test_long_vectors_are_not_rounded(spark):
    rows = [(i, [float((i * 7919 + j * 104729) % 99991) * 10 for j in range(8)], "x") for i in range(60)]
    assert search(spark, rows, 5) == all_pairs(rows, 5)


def test_repeated_rows_count_each_time(spark):
    rows = [(5, [1.0] * 8, "x"), (5, [1.0] * 8, "x"), (6, [0.5] * 8, "x"), (6, [0.5] * 8, "x")]
    assert search(spark, rows, 2) == sorted([(5, 1, 6, 16384), (5, 2, 6, 16384)] * 2)


def test_no_rows(spark):
    assert search(spark, [], 3) == []
    assert search(spark, [(1, None, "x")], 3) == []


def test_distant_groups_are_left_out(monkeypatch):
    """A group whose bound is below the limit is never compared."""
    near, far = np.full((4, 2), 100), np.full((4, 2), -100)
    pivots = np.array([[100.0, 100.0]])
    groups = [{"ids": np.arange(4) + 10 * g, "codes": x, "norm": 20000.0, "low": d.min(0), "high": d.max(0)}
              for g, x in enumerate((near, far)) for d in [vector_search.distances(x.astype(float), pivots)]]
    calls, original = [], vector_search.keep_best
    monkeypatch.setattr(vector_search, "keep_best", lambda *a: calls.append(1) or original(*a))
    _, score, item = vector_search.search_block(near[:1], np.array([99]), np.array([-10 ** 9]), pivots, groups, 4)
    assert len(calls) == 1 and item.tolist() == [0, 1, 2, 3] and set(score) == {20000}
