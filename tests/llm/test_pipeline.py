"""Near copies leave one document, and the stages fit together."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cohortlens.llm import partenum
from corpus_pipeline import STAGES


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(4, text), (2, text + " more"), (9, text), (2, text + " more"), (7, "other"), (7, "clash"), (None, None), (None, None), (1, "")]
    left = partenum.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(2, text + " more"), (7, "other"), (7, "clash"), (None, None), (None, None), (1, "")], key=str)


def test_stages_keep_the_columns_of_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == columns
    docs = docs.checkpoint()
    assert 0.7 * before < docs.count() < before
    mixed = STAGES[3][1](spark, docs, sf_small).checkpoint()
    assert mixed.columns == columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    tokens = STAGES[4][1](spark, mixed, sf_small).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(tokens) == mixed.count()
    for r in tokens:
        assert r.n_tokens == len(r.token_ids)
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
