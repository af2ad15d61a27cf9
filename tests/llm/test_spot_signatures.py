"""Fingerprints, their search and the comparison with the next document."""

from __future__ import annotations

import hashlib
import random

import pytest

from cohortlens.llm import spot_signatures as spot

SCHEMA = "doc_id long, text string, range string, guest string"


def texts() -> list[str]:
    rng = random.Random(4)
    words = ["the", "of", "and", "der", "la", *[f"word{i}" for i in range(80)]]
    return [" ".join(rng.choice(words) for _ in range(rng.randrange(0, 200))) for _ in range(60)]


def test_chains_follow_common_words():
    assert len(spot.spots("the one two three of four five six")) == 2
    assert (spot.spots("The one the two three") == spot.spots("the ONE two of three")).sum() == 1
    assert len(spot.spots("no chain")) == 1 and len(spot.spots(None)) == len(spot.spots(" ")) == 0


def test_every_text_meets_its_neighbour(spark):
    rows = [(i * 7, t, None, "x") for i, t in enumerate(texts())] + [(5000, None, None, None), (5000, "twice é", None, None), (None, "no id", None, None)]
    got = spot.against_next(spark.createDataFrame(rows, SCHEMA)).collect()
    order = sorted([(r[0], r[1] or "") for r in rows], key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        prints = [spot.fingerprint(spot.spots(t)) for t in (text, edited)]
        near = [spot.likeness(spot.spots(text), spot.spots(t)) for t in (edited, after)]
        want.append((i, len(text), hashlib.sha256(edited.encode()).hexdigest(), *prints, *near))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert spot.against_next(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_all_similar_pairs(spark):
    rng = random.Random(9)
    rows = []
    for t in texts():
        for _ in range(3):
            words = t.split()
            for _ in range(rng.randrange(0, 3) if words else 0):
                words[rng.randrange(len(words))] = "edited"
            rows.append((len(rows), " ".join(words), None, None))
    sets = {}
    for i, t, *_ in rows:
        if len(spot.spots(t)):
            sets.setdefault(spot.fingerprint(spot.spots(t)), (i, spot.spots(t)))
    every = sorted(sets.values(), key=lambda s: s[0])
    want = {(i, j): spot.likeness(a, b) for i, a in every for j, b in every if i < j and spot.likeness(a, b) >= 0.8}
    got = {(r.a, r.b): r.likeness for r in spot.similar_pairs(spot.fingerprints(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert want and got == pytest.approx(want)
