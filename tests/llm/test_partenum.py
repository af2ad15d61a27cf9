"""The near-duplicate join against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np

from cohortlens.llm import partenum

SCHEMA = "doc_id long, text string, node string, size string"


def expected(rows: list[tuple]) -> dict:
    """(size of set, smallest reachable id) by plain comparison; the ids are distinct."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower)) for i, text, *_ in rows}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    root = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_links_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "a b", "Zoë"]
    rows = [(1, None, "x", None), (2, "", "x", None), (3, " \t\n", None, "y"), (4, "one", None, None), (5, "ONE", None, None), (6, "one two", None, None)]
    for group in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 6, 9, 14, 25, 60, 140, 300]))]
        for copy in range(rng.choice([1, 2, 5])):
            text = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 40)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            if rng.random() < 0.4:
                text = text[: len(text) - rng.randrange(0, 1 + len(text) // 5)]
            rows.append((1000 - 6 * group - copy, " ".join(text).upper() if copy == 1 else "\t".join(text), None, None))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in partenum.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(7, "a b c d e f", None, None)] * 3 + [(None, "a b c d e f", None, None), (None, None, None, None)]
    got = partenum.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted([(7, 2, 7)] * 3 + [(None, 2, 7), (None, 0, None)], key=str)
    assert partenum.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for size in (4, 5, 7, 9, 10, 11, 12, 13, 14, 15, 16, 23, 48, 90, 333, 1500):
        for _ in range(40):
            union = rng.integers(0, 2**63, size, dtype=np.int64).astype(np.uint64)
            shared = -(-size * 8 // 10)
            left = rng.integers(0, size - shared + 1)
            a, b = union[: shared + left], np.concatenate([union[:shared], union[shared + left :]])
            assert len(np.intersect1d(partenum.signatures(a, 0.8), partenum.signatures(b, 0.8)))


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(2)
    for size in (1, 4, 9, 12, 14, 20, 36, 60):
        found = [np.unique(partenum.signatures(rng.integers(0, 2**63, size, dtype=np.int64).astype(np.uint64), 0.8)) for _ in range(3000)]
        assert len(np.unique(np.concatenate(found))) == sum(map(len, found)), size


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    """Links across blocks are found, those of members far from the lead too, without comparing all with all."""
    monkeypatch.setattr(partenum, "BLOCK", 2000)
    monkeypatch.setattr(partenum, "LEAST", 100)
    rng = random.Random(4)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(120):  # two families of near copies, and chains that lead away from them
        text = list(base if i % 3 else base[:50] + [f"v{k}" for k in range(50)])
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            text[rng.randrange(100)] = f"x{rng.randrange(9)}"
        rows.append((i, " ".join(text), None, None))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in partenum.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected(rows)
