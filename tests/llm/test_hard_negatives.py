"""Hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import hard_negatives


def brute(rows, positives, negatives):
    rows = [r for r in rows if None not in r]
    width = max(len(v) for _, _, v in rows)
    padded = [v + [0] * (width - len(v)) for _, _, v in rows]
    dot = lambda i, j: sum(a * b for a, b in zip(padded[i], padded[j]))
    out = []
    for i, (anchor, label, _) in enumerate(rows):
        if anchor % 10:
            continue
        scored = sorted((-dot(i, j), rows[j][0], rows[j][1]) for j in range(len(rows)) if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, name) for n, name, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, k + 1, name, -p, -n) for k, (n, name) in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("block", [8, 2048])
def test_same_as_brute_force(spark, monkeypatch, block):
    for name, value in {"BLOCK": block, "TOGETHER": 2, "ANCHORS": 7, "ZONES": 5}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(block)
    centers = [[rng.gauss(0, 60) for _ in range(12)] for _ in range(5)]
    rows = []
    for i in range(400):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        rows.append((i, label, [int(c + rng.gauss(0, 40)) for c in centers[rng.choice([label, 4])]]))
    rows += [(1000, None, [1] * 12), (1010, 2, None), (1020, 9, [5] * 12), (1030, 1, []), (1040, 1, [3])]
    rows += [(i, label, v) for i, label, v in rows[:12]]  # repeated rows, hence ties
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, vector array<long>, block string")
    got = hard_negatives.mine(docs, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5, 10)
    assert got.select("rank").count() == got.count()


def test_blocks_out_of_reach_are_not_read(spark, monkeypatch):
    """Two far clusters per label: zone maps must keep most pairs of anchors and blocks apart."""
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    rng = np.random.default_rng(1)
    rows = [(i, i % 2, [int(x) for x in rng.normal(0, 2, 4) + (300 if i % 4 < 2 else -300)]) for i in range(640)]
    read = []
    whole = hard_negatives.stored
    monkeypatch.setattr(hard_negatives, "stored", lambda df, what: (lambda t: (read.append(t.count()) if what == "routes" else None, t)[1])(whole(df, what)))
    hard_negatives.mine(spark.createDataFrame(rows, "vec_id long, label long, vector array<long>"), F.col("vec_id") == 0).count()
    assert read[0] <= 12 < 40  # of about 40 blocks, those of its own cluster and label


def test_the_curve_moves_by_single_steps():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        side = np.arange(1 << bits)
        points = np.stack([p.ravel() for p in np.meshgrid(*[side] * dimensions)])
        place = hard_negatives.hilbert(points, bits)
        assert sorted(place) == list(range(points.shape[1]))
        assert (np.abs(np.diff(points[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label long, vector array<long>")
    assert hard_negatives.mine(empty, F.lit(True)).count() == 0
