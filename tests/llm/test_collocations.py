"""Phrase mining against brute force on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortlens.llm import collocations


def plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in found.items()):
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


@pytest.mark.parametrize("sorted_together, top", [(40, 2000), (500_000, 12)])
def test_same_as_brute_force(spark, monkeypatch, sorted_together, top):
    monkeypatch.setattr(collocations, "SORTED", sorted_together)
    rng = random.Random(top)
    words = ["of", "The", "étude", "Ébène", "new", "york", "city", "a", "b", "straße", "☃", "x-y"]
    fixed = ["new York city hall of", "the THE the the the the the", "a b a b a b"]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words) if rng.random() < 0.7 else rng.choice(fixed) for _ in range(rng.randrange(12)))
        rows.append((re.sub(" ", lambda m: rng.choice([" ", " ", "  ", "\t", ", ", "\n", "\x0b"]), text), rng.choice(["en", "en", "de", None, "und"])))
    rows += [(None, "en"), ("", None), (" ,. ", "fr"), ("rare words only", "fr"), ("long new york " * 3000, "en")] + rows[:20]
    docs = spark.createDataFrame([(i, t, l, "clash") for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, words string")
    got = collocations.collocations(docs, least=15, top=top).collect()
    assert sorted(map(tuple, got)) == plain(rows, 15, top)


def test_scores_beyond_64_bits_are_exact(spark):
    n = 3 * 10**12
    row = spark.createDataFrame([(10**12, n, 10**12 + 1, 10**12 + 3)], "a long, n long, l long, r long")
    got = row.selectExpr("cast(a as decimal(19,0)) * 1000 * cast(n as decimal(19,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))").first()[0]
    assert got == 1000 * 10**12 * n // ((10**12 + 1) * (10**12 + 3))


def test_rare_partitions_are_given_up():
    suffix = np.array([[7, 7, 7, 9, 9], [1, 1, 2, 1, 1], [3, 4, 0, 0, 5], [0] * 5, [0] * 5], dtype=np.uint64)
    found = {tuple(map(int, w)): n for w, n in collocations.frequent(suffix, np.array([2, 1, 9, 1, 1]), 3, 2)}
    assert found == {(7, 1): 3, (7, 2): 9}


def test_suffixes_end_where_their_phrase_turns_rare(spark, monkeypatch):
    dealt, suffixes = [], collocations.suffixes
    monkeypatch.setattr(collocations, "suffixes", lambda *given: dealt.append(suffixes(*given)) or dealt[-1])
    rng = random.Random(5)
    rows = [(" ".join(f"w{rng.randrange(30)}" for _ in range(1000)), "en") for _ in range(40)]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string").coalesce(1), least=15).collect()
    assert sorted(map(tuple, got)) == plain(rows, 15, 2000)
    assert dealt[0].count() <= 30 * 30  # each pair is frequent and hardly any longer phrase


def test_crowded_sieves_lose_and_add_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CELLS", 12)
    rng = random.Random(6)
    rows = [(" ".join(f"w{int(rng.paretovariate(0.5)) % 900}" for _ in range(1000)), "en") for _ in range(50)]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), least=15).collect()
    assert sorted(map(tuple, got)) == plain(rows, 15, 2000)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
