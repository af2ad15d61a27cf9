"""Removal of repeated strings and recurring word passages against plain comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import passages, phrase_automata, suffix_array

SCHEMA = "doc_id long, text string, node string, spans string"


def covered(rows: list, window: int) -> list[list[bool]]:
    """Which units of each row lie in a window that starts more than once."""
    counts = Counter(tuple(r[i : i + window]) for r in rows for i in range(len(r) - window + 1))
    out = [[False] * len(r) for r in rows]
    for r, flags in zip(rows, out):
        for i in range(len(r) - window + 1):
            if counts[tuple(r[i : i + window])] > 1:
                flags[i : i + window] = [True] * window
    return out


def corpus() -> list[tuple]:
    rng = random.Random(11)
    words = [f"w{i}é" for i in range(300)]
    passages = [[rng.choice(words) for _ in range(rng.choice([10, 34, 35, 36, 60, 150]))] for _ in range(12)]
    texts = [None, "", " \n", "short", "aaaa" * 200, "a" * 199, "b" * 201, "x y " * 90]
    for _ in range(70):
        parts = [[rng.choice(words) for _ in range(rng.randrange(0, 60))], rng.choice(passages), [rng.choice(words) for _ in range(rng.randrange(0, 9))], rng.choice(passages)]
        texts.append(rng.choice([" ", "\t", "  "]).join(w for p in parts[: rng.randrange(1, 5)] for w in p))
    texts += texts[-3:]
    return [(i if i != 20 else None, t, "clash", None) for i, t in enumerate(texts)]


def test_repeated_strings(spark):
    rows = corpus()
    got = suffix_array.remove_repeats(spark.createDataFrame(rows, SCHEMA)).select("row.*", "n_bytes", "n_removed", "n_spans", "kept").collect()
    data = [(t or "").encode() for _, t, *_ in rows]
    want = Counter()
    for (i, text, *_), d, flags in zip(rows, data, covered(data, 200)):
        starts = sum(f and not before for f, before in zip(flags, [False, *flags]))
        want[(i, text, len(d), sum(flags), starts, bytes(b for b, f in zip(d, flags) if not f))] += 1
    assert Counter((r.doc_id, r.text, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want


def test_recurring_passages(spark):
    rows = corpus()
    got = phrase_automata.remove_recurring(spark.createDataFrame(rows, SCHEMA)).select("row.*", "n_words", "n_removed", "kept").collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    want = Counter(
        (i, len(w), sum(flags), " ".join(x for x, f in zip(w, flags) if not f)) for (i, *_), w, flags in zip(rows, words, covered(words, 35))
    )
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == want


@pytest.mark.parametrize("module, search", [(suffix_array, "repeats"), (phrase_automata, "locate")])
def test_notice_in_most_texts(spark, monkeypatch, module, search):
    """No search gets more phrases because more texts hold a notice, and none of its repeats is missed."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    notice, before = [word() for _ in range(70)], [[word() for _ in range(3)] for _ in range(40)]
    texts = [" ".join([word() for _ in range(40)] + rng.choice(before) + notice + [word() for _ in range(40)]) for _ in range(400)]
    found, most = getattr(module, search), 10 << 12

    def bounded(phrases, twice, window):
        assert sum(map(len, phrases)) <= most
        return found(phrases, twice, window)

    monkeypatch.setattr(passages, "SHARD", 1 << 12)
    monkeypatch.setattr(module, search, bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    remove, window, units = (suffix_array.remove_repeats, 200, str.encode) if module is suffix_array else (phrase_automata.remove_recurring, 35, str.split)
    got = {r.doc_id: r.n_removed for r in remove(docs, window).select("row.doc_id", "n_removed").collect()}
    assert got == {i: sum(flags) for i, flags in enumerate(covered([units(t) for t in texts], window))}


def test_repetitive_text():
    """What a text of few different strings is cut into stays in proportion to it, and is mostly equal."""
    for text, most in (("a" * 1_000_000, 3), ("ab " * 300_000, 6)):
        units = passages.bytes_of(pa.array([text]))
        _, _, first, last, recurs = passages.anchors(units, 200, suffix_array.GRAM)
        assert recurs[:-1].all() and first[0] == 0 and last[-1] == len(text) - 200 and (first[1:] == last[:-1] + 1).all()
        assert (last - first + 200).sum() < 3 * len(text)
        assert len({text[a : b + 200] for a, b in zip(first, last)}) <= most


def test_repeats_within_one_text(spark):
    texts = ["a" * 201, "a" * 5000, "b" * 200, "cd" * 101, "cd" * 100, "x y " * 18, "x y " * 17 + "x", "p q r " * 200]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for remove, window, units in ((suffix_array.remove_repeats, 200, str.encode), (phrase_automata.remove_recurring, 35, str.split)):
        for one in (docs, docs.where("doc_id = 0"), docs.where("doc_id = 5")):
            ids = sorted(r.doc_id for r in one.collect())
            got = {r.doc_id: r.n_removed for r in remove(one, window).select("row.doc_id", "n_removed").collect()}
            assert got == {i: sum(flags) for i, flags in zip(ids, covered([units(texts[i]) for i in ids], window))}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_array.remove_repeats(empty).count() == phrase_automata.remove_recurring(empty).count() == 0


def test_suffix_order(monkeypatch):
    monkeypatch.setattr(suffix_array, "IN_MEMORY", 50)  # so that queues use their files
    rng = random.Random(2)
    for letters in (b"a", b"ab", b"abc", bytes(range(256))):
        for size in (1, 2, 17, 900):
            text = bytes(rng.choice(letters) for _ in range(size))
            found = np.concatenate(list(suffix_array.sorted_suffixes(np.frombuffer(text, dtype=np.uint8), 10**9)))
            assert found[::-1].tolist() == sorted(range(size), key=lambda i: text[i:])
