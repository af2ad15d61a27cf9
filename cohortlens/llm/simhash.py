"""Near-duplicate detection by SimHash fingerprints, linked by a self-join of their binary trie.

A fingerprint has 64 bits, each the majority among the hashes of a text's word runs, so
that texts with mostly the same runs differ in few bits. All fingerprints that differ in at
most a few bits are found by walking their trie in pairs of nodes: a pair that parts at a
bit spends one unit of its error budget, and overspent pairs are dropped with all that lies
below them. The pairs of nodes at a certain depth are the tasks of the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.components import components

SEED = 42
BITS = 64
#: Fingerprints under one node where the search is dealt out, and the most bits it is dealt out by.
NODE, DEEPEST = 1 << 18, 16
#: Pairs of nodes looked at together.
PAIRS = 1 << 20


def run_hashes(text: bytes, size: int) -> np.ndarray:
    """The XXH64 of every run of `size` words; of all words if there are fewer, none without words."""
    words = text.lower().split()  # for bytes, both know ASCII only
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else [], dtype=np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]])
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist())], dtype=np.uint64)


def fingerprint(text: bytes, size: int) -> int:
    """The bits that more than half of a text's run hashes have; 0 without words."""
    hashes = run_hashes(text, size)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", size: int = 3) -> DataFrame:
    """The fingerprint of each row's text, as a signed long.

    Returns ``row`` (the input columns as a struct, so that none can clash) and
    ``fingerprint``. Null, empty and blank texts have the fingerprint 0.
    """

    @F.arrow_udf("long")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", size) for t in texts.cast(pa.large_binary())], pa.int64())

    return docs.select(F.struct("*").alias("row"), of_batches(F.col(text)).alias("fingerprint"))


def forest(size: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links between nodes 0 to size - 1 reduced to one from each node to the lowest it reaches."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            linked = np.flatnonzero(root != np.arange(size))
            return linked, root[linked]


def near_pairs(values: np.ndarray, first: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ascending, distinct uint64 values that differ in at most `budget` bits.

    With `first` = 0 all values are compared with each other, else those before the index
    `first` with the rest. Links that follow from others are left out, so there are never
    more than values.
    """
    n = len(values)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    ones: list[np.ndarray] = []  # of each bit from the top: how many values before an index have it
    whole = (0, n, 0, n) if not first else (0, first, first, n)
    stack = [(0, *(np.array([x]) for x in whole), np.zeros(1, np.int8))]
    while stack:
        depth, a, a_end, b, b_end, spent = stack.pop()
        if len(a) > PAIRS:
            half = len(a) // 2
            stack += [(depth, *(x[part] for x in (a, a_end, b, b_end, spent))) for part in (slice(half), slice(half, None))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= budget)
        found.append((x[near], y[near]))
        held += int(near.sum())
        if held > n + PAIRS:
            found = [forest(n, *map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
        a, a_end, b, b_end, spent = (v[~single] for v in (a, a_end, b, b_end, spent))
        if not len(a):
            continue
        if depth == len(ones):
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int64)]))
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        itself, more = a == b, spent + np.int8(1)
        children = [(a, a_mid, b, b_mid, spent), (a_mid, a_end, b_mid, b_end, spent), (a, a_mid, b_mid, b_end, more), (a_mid, a_end, b, b_mid, more)]
        kept = []
        for which, child in enumerate(children):
            alive = (child[0] < child[1]) & (child[2] < child[3]) & (child[4] <= budget)
            if which == 3:
                alive &= ~itself  # the same pair the other way round
            kept.append([v[alive] for v in child])
        stack.append((depth + 1, *map(np.concatenate, zip(*kept))))
    return forest(n, *map(np.concatenate, zip(*found)))


def link(prints: DataFrame, budget: int = 3) -> DataFrame:
    """Links (a, b) that connect all of some distinct fingerprints with at most `budget` differing bits.

    Takes a column ``fingerprint`` without repeats or nulls. The top bits deal the
    fingerprints to nodes, as deep as the fullest node needs; each goes to every pair of
    its node with one that `budget` allows.
    """
    top = F.shiftrightunsigned("fingerprint", BITS - DEEPEST)
    sizes = np.zeros(1 << DEEPEST, dtype=np.int64)
    for node, count in prints.groupBy(top).count().toLocalIterator():  # at most 2**DEEPEST rows
        sizes[node] = count
    depth = 4 if sizes.sum() > 10_000 else 0
    while depth < DEEPEST and sizes.reshape(1 << depth, -1).sum(axis=1).max() > NODE:
        depth += 1
    node = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("long")
    masks = [m for m in range(1 << depth) if m.bit_count() <= budget]
    pairs = prints.select("fingerprint", node.alias("node"), F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
    other = F.col("node").bitwiseXOR(F.col("mask"))
    dealt = pairs.select("fingerprint", F.least("node", other).alias("one"), F.greatest("node", other).alias("two"))

    def search(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
        values = np.sort(cell["fingerprint"].to_numpy().view(np.uint64))
        one, two = (k.as_py() for k in key)
        first = int(np.searchsorted(values, np.uint64(two << (BITS - depth)))) if one != two else 0
        alone = one != two and first in (0, len(values))
        a, b = near_pairs(values, first, budget) if len(values) and not alone else (np.zeros(0, int),) * 2
        return pa.table({"a": values[a].view(np.int64), "b": values[b].view(np.int64)})

    return dealt.groupBy("one", "two").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 3, budget: int = 3) -> DataFrame:
    """Groups the texts whose fingerprints are linked by at most `budget` differing bits.

    Returns ``row`` (the id alone), ``fingerprint`` (signed long) and ``component_id``, the
    smallest id of the group. Copies share a fingerprint and are searched once; texts
    without words share the fingerprint 0. Repeated ids are grouped each by its own text, a
    null id is never a group's smallest unless it has no other. No rows give no rows.
    """
    rows = stored(fingerprints(docs.select(F.col(id), F.col(text)), text, size).select(F.col(f"row.`{id}`").alias("id"), "fingerprint"), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    roots = components(link(prints.select("fingerprint"), budget)).select(F.col("node").alias("fingerprint"), "root")
    rooted = prints.join(roots, "fingerprint", "left").select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.struct(F.col("id").alias(id)).alias("row"), "fingerprint", "component_id")
