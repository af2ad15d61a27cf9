"""Held-out accuracy of language identification on made-up languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortlens.llm import language_id

# Syllables of three invented languages.
SYLLABLES = {"xa": "ka ro ti mu sen ba lo".split(), "xb": "schü ver ung lich ät gen".split(), "xc": "ção nh lh ão ez ira ue".split()}


def text(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(2, 80)))


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    rows = [(i, text(lang, rng), lang) for i in range(900) for lang in [list(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame(rows + [(-1, None, "xa"), (-2, "ka ro", None), (-3, "12 !?", None), (-4, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 4 != 2"), per_language=150)
    out = language_id.identify(docs.withColumn("score", F.lit("clash")), model).collect()
    assert len(out) == docs.count()
    held = [r for r in out if r.row.doc_id >= 0 and r.row.doc_id % 4 == 2]
    assert sum(r.language == r.row.lang for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in out)
    nothing = {r.row.doc_id: (r.language, r.score, r.accepted) for r in out if r.row.doc_id in (-1, -3, -4)}
    assert set(nothing.values()) == {("und", 0.0, False)} and len(nothing) == 3


def test_scores_are_those_of_the_averaged_grams():
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(0)
    model = language_id.Model(["a", "b"], rng.normal(size=(language_id.BUCKETS, 2)), np.array([0.1, -0.1]), 0.5)
    texts = ["héllo Wörld", "x", "", "long " * 300_000]
    best, sure = language_id.score_texts(pa.array(texts), model)
    for i, t in enumerate(texts):
        buckets, counts = language_id.features(t)
        z = (model.table[buckets] * counts[:, None]).sum(0) / max(1, counts.sum()) + model.bias
        if t:
            assert best[i] == z.argmax() and abs(sure[i] - 1 / (1 + np.exp(-abs(z[0] - z[1])))) < 1e-6


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert language_id.train(docs) is None
    assert language_id.identify(docs, None).first().language == "und"
    assert language_id.identify(docs.limit(0), None).count() == 0


def test_languages_of_few_texts_with_many_copies(spark):
    texts = [(f"{'abcdefghijkl'[i] * 4} {n}", f"l{i:02}") for i in range(12) for n in range(10)]
    copies = spark.createDataFrame(texts, "text string, lang string").crossJoin(spark.range(60))
    model = language_id.train(copies, per_language=40, epochs=1)
    assert model.languages == sorted({lang for _, lang in texts})
