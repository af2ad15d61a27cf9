"""Top-k search against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm import vector_search


def brute(rows, k):
    out = []
    for i, (name, v) in enumerate(rows):
        if v is not None and name is not None and name % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), other) for j, (other, w) in enumerate(rows) if j != i and w is not None]
            scores.sort(key=lambda s: (s[0], s[1]))
            out += [(name, r + 1, other, -s) for r, (s, other) in enumerate(scores[:k])]
    return sorted(out)


def test_same_as_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_CANDIDATES", 150)
    monkeypatch.setattr(vector_search, "CELL_QUERIES", 20)
    rng = random.Random(1)
    rows = [(i, [int(rng.gauss(0, 90) * (1 + 3 * (i % 7 == 0))) for _ in range(40)]) for i in range(500)]
    rows += rows[:30] + [(1000, None), (1001, []), (1010, [5]), (1020, [0] * 40)]
    rows += [(2000 + i, rows[3][1]) for i in range(40)]  # ties
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5)


def test_large_numbers_stay_exact(spark):
    rows = [(i, [2**29 + i * 7, 2**28 - i, 3]) for i in range(12)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5)


def test_counts_and_single_columns(spark):
    rows = [(i, [i, 1]) for i in range(12)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0)
    assert got.count() == 10
    assert sorted(r[0] for r in got.select("score").collect()) == sorted(r[3] for r in brute(rows, 5))


def test_quantized_and_empty(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([1.0, None],), ([float("inf")],), (None,), ([],)]
    out = spark.createDataFrame(rows, "v array<float>").select(vector_search.quantized(F.col("v"), 256)).collect()
    assert [r[0] for r in out] == [[128, -1], None, None, None, None, []]
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_k(empty, F.lit(True)).count() == 0
