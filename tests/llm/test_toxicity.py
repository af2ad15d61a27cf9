"""Severity model on made-up texts with made-up insults, held-out rows included."""

from __future__ import annotations

import random

from cohortlens.llm import toxicity


def corpus(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Made up for the test: a fifth of the texts hold one to nine of five insults."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abdelnorst") for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(5, 120))]
        bad = i % 5 == 0
        for _ in range(rng.randrange(1, 10) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Zounderkite!", "gnashgab", "(muckspout)", "FOPDOODLE", "saddlegoose,"]))
        rows.append((i, " ".join(words), int(bad)))
    return rows


def test_held_out_texts(spark):
    rows = corpus(1500, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    fresh = [(i, t, "clash") for i, t, _ in corpus(500, 2)] + [(-1, None, None), (-2, "", None), (-3, "plain " * 200_000, None), (-3, "plain " * 200_000, None)]
    out = toxicity.score(spark.createDataFrame(fresh, "doc_id long, text string, severity string"), model).collect()
    assert len(out) == len(fresh)
    right = sum(r.toxic == (r.row.doc_id >= 0 and r.row.doc_id % 5 == 0) for r in out)
    assert right >= 0.99 * len(out)
    assert list(model.thresholds) == sorted(model.thresholds)
    insults = {r.row.doc_id: sum(w in r.row.text.lower() for w in ("zounder", "gnash", "muck", "fopd", "saddleg")) for r in out if r.row.text}
    mean = lambda k: (lambda s: sum(s) / len(s))([r.severity for r in out if insults.get(r.row.doc_id) == k])
    assert mean(0) < mean(1) < mean(3) < mean(4)


def spoken(n: int, seed: int, every: int) -> list[tuple[int, str, str, int]]:
    """Made up for the test: three languages, one of them spoken in six texts of ten. Each `every`-th text of
    a language holds its insults, which two of the languages inflect so much that hardly a form occurs twice."""
    rng = random.Random(seed)
    kinds = {"large": ("abdelnorst", ["zounderkite"], False), "middle": ("aegiklmpu", ["quaddel"], True), "small": ("cfhijoruy", ["vexbo", "wommel"], True)}
    rows, seen = [], dict.fromkeys(kinds, 0)
    for i in range(n):
        name = "large" if i % 10 < 6 else "middle" if i % 10 < 8 else "small"
        letters, insults, inflected = kinds[name]
        made_up = lambda least: "".join(rng.choice(letters) for _ in range(rng.randrange(least, least + 4)))
        words = [made_up(1) for _ in range(rng.randrange(20, 80))]
        seen[name] += 1
        bad = seen[name] % every == 0
        for _ in range(rng.randrange(3, 7) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(insults) + (made_up(3) if inflected else ""))
        rows.append((i, name, " ".join(words), int(bad)))
    return rows


def recall(spark, every: int, n: int) -> dict[str, float]:
    """The share of held-out toxic texts that are rejected, by language; checks that clean ones are not."""
    rows = spoken(n, 3, every)
    docs = spark.createDataFrame([(i, text) for i, _, text, _ in rows], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, bad) for i, _, _, bad in rows], "doc_id long, toxic int"))
    fresh = spark.createDataFrame(spoken(1000, 4, 8), "doc_id long, language string, text string, bad int")
    out = toxicity.score(fresh, model).select("row.*", "toxic").collect()
    assert sum(r.toxic for r in out if not r.bad) <= 0.01 * len(out)
    found = {name: [r.toxic for r in out if r.bad and r.language == name] for name in ("large", "middle", "small")}
    return {name: sum(f) / len(f) for name, f in found.items()}


def test_every_language(spark):
    assert min(recall(spark, 8, 2000).values()) >= 0.9


def test_few_toxic_texts(spark):
    assert recall(spark, 400, 6000)["large"] >= 0.9  # 9 texts of 6000 in that language


def test_more_labels_than_are_learned_from(spark):
    rows = corpus(1500, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    out = toxicity.score(docs, toxicity.train(docs, labels, most_labels=400)).select("row.doc_id", "toxic").collect()
    assert sum(r.toxic == (r.doc_id % 5 == 0) for r in out) >= 0.98 * len(out)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, none)
    assert [(r.severity, r.toxic) for r in toxicity.score(docs, model).collect()] == [(0.0, False)]
    assert toxicity.score(docs.limit(0), model).count() == 0
