"""SimHash fingerprints and the trie search against brute force, on made-up texts and numbers."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from cohortlens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], budget: int) -> list[int]:
    """The smallest index that each value reaches by values within the budget."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= budget and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def flipped(value: int, rng: random.Random, times: int) -> int:
    for _ in range(times):
        value ^= 1 << rng.randrange(64)
    return value


@pytest.mark.parametrize("pairs", [7, 1 << 20])
def test_trie_finds_all_near_values(monkeypatch, pairs):
    monkeypatch.setattr(simhash, "PAIRS", pairs)
    rng = random.Random(pairs)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = np.array(sorted({0, 2**64 - 1, *(flipped(s, rng, rng.randrange(6)) for s in seeds for _ in range(6))}), dtype=np.uint64)
    a, b = simhash.near_pairs(values, 0, 3)
    root = np.arange(len(values))
    root[a] = b
    assert root.tolist() == groups([int(v) for v in values], 3)
    half = len(values) // 2
    a, b = simhash.near_pairs(values, half, 3)
    linked = {frozenset((i, j)) for i in range(half) for j in range(half, len(values)) if int(values[i] ^ values[j]).bit_count() <= 3}
    root = np.arange(len(values))
    root[a] = b
    assert all(root[i] == root[j] for i, j in map(tuple, linked)) and len(a) <= len({i for link in linked for i in link})


@pytest.mark.parametrize("node", [3, 1 << 18])
def test_same_as_brute_force(spark, monkeypatch, node):
    monkeypatch.setattr(simhash, "NODE", node)
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcÉßž☃") for _ in range(3))
    bases = [[word() for _ in range(rng.randrange(1, 90))] for _ in range(40)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "É b", "x " * 50_000, "A\x0bb\x0cc d e"]
    for base in bases:
        for _ in range(4):
            words = list(base)
            words[rng.randrange(len(words))] = word()
            texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    rows = [(i * 7 % 1000, t, "clash") for i, t in enumerate(texts)] + [(3000, texts[20], "copy"), (3000, texts[30], "copy")]
    out = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    root = groups(prints, 3)
    smallest = {g: min(r[0] for r, h in zip(rows, root) if h == g) for g in root}
    expected = sorted((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, root))
    assert sorted((r.row.doc_id, r.fingerprint % 2**64, r.component_id) for r in out.collect()) == expected


def test_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
