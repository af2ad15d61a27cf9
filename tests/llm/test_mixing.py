"""Source mixing against totals worked out in plain Python."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cohortlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, row string"


def expected_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, capped, total = {}, set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        share = sum(w for s, w in weight.items() if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / share for s in names}
        above = {s for s in names if target[s] > most * sizes[s] + 1e-9}
        if not above:
            return target
        capped |= above


def test_sources_come_near_their_targets(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        source = rng.choice(["a", "a", "a", "a", "B", "é", "tiny", None])
        if source == "tiny" and i % 40:
            source = "a"
        rows.append((i, " ".join(["w"] * rng.randrange(0, 30)), source, "clash", "clash"))
    rows += [(7000, None, "a", None, None), (None, "x\ty\u00a0z  q", None, None, None), (7001, "", "void", None, None)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_sources(docs).select("row.*", F.col("size").alias("words"), "source_size", "target", "taken", "copies")
    got = out.select("doc_id", F.col("words"), "row", "target", "taken", "copies", "source", "source_size").collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    want = expected_targets(sizes)
    taken: dict = {}
    for r in got:
        assert r.source_size == sizes[r.source]
        assert abs(r.target - want[r.source]) < 1e-6
        assert r.taken == r.copies * r.words <= 3 * r.words
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, words in taken.items():
        assert abs(words - want[source]) <= 15


def test_reruns_and_partitions_agree(spark):
    docs = spark.range(500).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 17).cast("int")).alias("text"), (F.col("id") % 3).cast("string").alias("source")
    )
    pick = lambda d: sorted(map(tuple, mixing.mix_sources(d).select("row.doc_id", "taken").collect()))
    assert pick(docs) == pick(docs.repartition(7))


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
