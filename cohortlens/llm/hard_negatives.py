"""Hard negatives: vectors of other labels that score close below an anchor's own positives.

The vectors lie in blocks along a Hilbert curve, label by label, so that a block holds
neighbours. Every block has a zone map, the lowest and highest value of each dimension, from
which interval arithmetic tells what scores its vectors can have with an anchor. Anchors read
only the blocks that may hold one of their best positives, then only those that may hold one
of the best negatives of a window, a range of scores below a positive's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored

#: Vectors of a block, blocks searched together, and anchors that read blocks together.
BLOCK, TOGETHER, ANCHORS = 2048, 16, 1024
#: Zone maps looked at together.
ZONES = 4096
#: Dimensions that the curve runs through, those of most variance, and bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with one row per dimension, values below 2**bits."""
    x = [p.astype(np.int64) for p in points]
    for level in range(bits - 1, 0, -1):
        side, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            flip = (x[i] & side) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[i] = x[i] ^ swap
            x[0] = x[0] ^ np.where(flip, below, swap)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level & 1) > 0, (1 << level) - 1, 0)
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for values in x:
            place = place << 1 | ((values ^ turn) >> level & 1)
    return place


def _dense(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat.flatten().to_numpy()
    return out


def _profile(vectors: DataFrame) -> np.ndarray:
    """Per dimension: count, sum, sum of squares, least and greatest value of its components."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max([0, *batch["vector"].value_lengths().to_pylist()])
            m = _dense(batch["vector"], width).astype(float)
            if m.size:
                columns = [np.arange(width), np.full(width, float(len(m))), m.sum(0), (m**2).sum(0), m.min(0), m.max(0)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["d", "n", "s", "q", "low", "high"])

    found = vectors.select("vector").mapInArrow(sums, "d long, n double, s double, q double, low double, high double")
    whole = found.groupBy("d").agg(F.sum("n"), F.sum("s"), F.sum("q"), F.min("low"), F.max("high")).orderBy("d")
    return np.array([tuple(r)[1:] for r in whole.collect()]).reshape(-1, 5)  # one row per dimension


def blocks(vectors: DataFrame, profile: np.ndarray) -> DataFrame:
    """The vectors written in the order of label and curve, with a ``row_id`` and their ``block``."""
    n, total, squares, low, high = profile.T
    variance = squares / n - (total / n) ** 2
    chosen = np.argsort(-variance, kind="stable")[:CURVE_DIMENSIONS]
    scale = ((1 << CURVE_BITS) - 1) / np.maximum(high - low, 1)[chosen]

    @F.arrow_udf("long")
    def place(vector: pa.Array) -> pa.Array:
        points = np.clip((_dense(vector, len(profile))[:, chosen] - low[chosen]) * scale, 0, (1 << CURVE_BITS) - 1)
        return pa.array(hilbert(points.T, CURVE_BITS) if len(chosen) else np.zeros(len(vector), np.int64))

    order = ["label", "place", "vec_id"]
    ordered = vectors.withColumn("place", place("vector")).repartitionByRange("label", "place").sortWithinPartitions(*order)
    numbered = ordered.drop("place").withColumn("row_id", F.monotonically_increasing_id())
    return stored(numbered.withColumn("block", F.expr(f"row_id div {BLOCK}")), "vector-blocks")


def zone_maps(rows: DataFrame, width: int) -> DataFrame:
    """Least and greatest value per dimension of each label's vectors in a block; a block may have several."""

    def zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            label, block = batch["label"].to_numpy(), batch["block"].to_numpy()
            start = np.flatnonzero(np.append(True, (label[1:] != label[:-1]) | (block[1:] != block[:-1])))
            m = _dense(batch["vector"], width)
            yield pa.RecordBatch.from_pydict({
                "label": label[start], "block": block[start], "size": np.diff(np.append(start, len(label))),
                "low": list(np.minimum.reduceat(m, start)), "high": list(np.maximum.reduceat(m, start)),
            })

    return rows.select("label", "block", "vector").mapInArrow(zones, "label long, block long, size long, low array<long>, high array<long>")


def _reach(least: np.ndarray, size: np.ndarray, k: int) -> float:
    """A score that k vectors surely reach, given the least score and the size of some zones."""
    order = np.argsort(-least)
    enough = np.searchsorted(np.cumsum(size[order]), k)
    return least[order[enough]] if enough < len(order) else -np.inf


def _chunk(anchors: DataFrame) -> Column:
    """Deals anchors that follow each other on the curve to chunks of about ANCHORS."""
    chunks = 1 + anchors.count() // ANCHORS
    bounds = anchors.approxQuantile("row_id", [i / chunks for i in range(1, chunks)], 0.1 / chunks) if chunks > 1 else []

    @F.arrow_udf("long")
    def chunk(row: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, row.to_numpy(zero_copy_only=False), side="right").astype(np.int64))

    return chunk("row_id")


#: (anchors, label of each zone, its size, least and greatest score per anchor and zone) -> zones to read.
Choice = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
Search = Callable[[pa.Table, pa.Table, np.ndarray], dict]


def _read(anchors: DataFrame, rows: DataFrame, zones: DataFrame, width: int, choose: Choice, search: Search, schema: str) -> DataFrame:
    """Chooses the blocks that each ``chunk`` of anchors must read, then searches these."""
    shelves = 1 + zones.count() // ZONES
    chunks = anchors.agg(F.max("chunk")).first()[0]
    if chunks is None:
        return rows.sparkSession.createDataFrame([], schema)

    def route(key: tuple[pa.Scalar, ...], some: pa.Table, maps: pa.Table) -> pa.Table:
        label, block, size = (maps[c].to_numpy() for c in ("label", "block", "size"))
        needed = np.zeros(len(label), dtype=bool)
        if len(some) and len(label):
            a, low, high = (_dense(v, width).astype(float) for v in (some["vector"], maps["low"], maps["high"]))
            up, down = np.maximum(a, 0), np.minimum(a, 0)
            slack = 1e-12 * (np.abs(a) @ np.maximum(np.abs(low), np.abs(high)).T)
            needed = choose(some, label, size, up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack)
        return pa.table({"chunk": np.full(int(needed.sum()), key[0].as_py()), "label": label[needed], "block": block[needed]})

    every = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long")))
    asked = anchors.withColumn("shelf", every(shelves - 1)).groupBy("chunk", "shelf")
    maps = zones.withColumns({"chunk": every(chunks), "shelf": F.pmod(F.xxhash64("block"), F.lit(shelves))}).groupBy("chunk", "shelf")
    routes = stored(asked.cogroup(maps).applyInArrow(route, "chunk long, label long, block long").distinct(), "routes")

    group = F.expr(f"block div {TOGETHER}").alias("cell")
    readers = anchors.join(routes.select("chunk", group).distinct(), "chunk").groupBy("chunk", "cell")
    read = rows.join(routes, ["label", "block"]).select("chunk", group, "label", "vec_id", "row_id", "vector").groupBy("chunk", "cell")

    def find(some: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by([("vec_id", "ascending"), ("row_id", "ascending")])
        a, b = _dense(some["vector"], width), _dense(candidates["vector"], width)
        small = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**53
        scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if small else a @ b.T
        return pa.table(search(some, candidates, scores))

    return readers.cogroup(read).applyInArrow(find, schema)


def _best(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest of some scores are, the first of equal ones first."""
    at = np.flatnonzero(among)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], len(at) - k)[len(at) - k]]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """The hardest negatives of every anchor and positive, by inner product.

    Takes (vec_id, label: long, vector: array<long>). An anchor's positives are the
    `positives` other rows of its label that score highest; for each, the result has the
    first `negatives` rows of other labels that score from `least` to `most` percent of it:
    anchor_id, positive_id, rank from 1, negative_id, positive_score, negative_score. Ties
    go to the smaller vec_id.

    Rows with a null in any of the three columns take no part. A repeated vec_id counts
    once per row. Shorter vectors count as filled up with zeros. An anchor without
    another row of its label, or without rows in the range, has no result.
    """
    whole = vectors.dropna(subset=["vec_id", "label", "vector"]).select(
        "vec_id", F.col("label").cast("long").alias("label"), "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    profile = _profile(whole)
    width = len(profile)
    rows = blocks(whole, profile)
    zones = stored(zone_maps(rows, width), "zone-maps")
    asking = rows.where("is_anchor").select("row_id", "vec_id", "label", "vector")
    anchors = stored(asking.withColumn("chunk", _chunk(asking)), "anchors")

    def may_be_positive(some: pa.Table, label: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        needed = np.zeros(len(label), dtype=bool)
        for i, own in enumerate(some["label"].to_pylist()):
            same = np.flatnonzero(label == own)
            reach = _reach(low[i, same], size[same], positives + 1)  # one may be the anchor itself
            needed[same[high[i, same] >= reach]] = True
        return needed

    def positives_in(some: pa.Table, candidates: pa.Table, scores: np.ndarray) -> dict:
        label, row, name = (candidates[c].to_numpy() for c in ("label", "row_id", "vec_id"))
        best = [_best(scores[i], (label == own) & (row != at), positives) for i, (own, at) in enumerate(zip(some["label"].to_pylist(), some["row_id"].to_pylist()))]
        anchor, at = np.repeat(np.arange(len(best)), [len(b) for b in best]), np.concatenate([*best, np.zeros(0, int)]).astype(int)
        return {"anchor": some["row_id"].to_numpy()[anchor], "positive_id": name[at], "row": row[at], "positive_score": scores[anchor, at]}

    found = _read(anchors, rows, zones, width, may_be_positive, positives_in, "anchor long, positive_id long, row long, positive_score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id", "row")
    chosen = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    windows = chosen.groupBy(F.col("anchor").alias("row_id")).agg(F.sort_array(F.collect_list(F.struct("nth", "positive_id", "positive_score"))).alias("positives"))
    anchors = stored(anchors.join(windows, "row_id"), "anchors")  # at most `positives` each

    def ranges(some: pa.Table) -> Iterator[tuple[int, int, dict, int, int]]:
        for i, (own, each) in enumerate(zip(some["label"].to_pylist(), some["positives"].to_pylist())):
            for p in each:
                yield i, own, p, -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100

    def may_be_negative(some: pa.Table, label: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        needed = np.zeros(len(label), dtype=bool)
        for i, own, _, start, end in ranges(some):
            inside = (label != own) & (low[i] >= start) & (high[i] <= end)
            reach = max(start, _reach(low[i, inside], size[inside], negatives))
            needed |= (label != own) & (high[i] >= reach) & (low[i] <= end)
        return needed

    def negatives_in(some: pa.Table, candidates: pa.Table, scores: np.ndarray) -> dict:
        label, row, name = (candidates[c].to_numpy() for c in ("label", "row_id", "vec_id"))
        out: dict[str, list] = {c: [] for c in ("anchor", "anchor_id", "nth", "positive_id", "positive_score", "negative_id", "row", "negative_score")}
        rows_, names = some["row_id"].to_pylist(), some["vec_id"].to_pylist()
        for i, own, p, start, end in ranges(some):
            at = _best(scores[i], (label != own) & (scores[i] >= start) & (scores[i] <= end), negatives)
            once = (rows_[i], names[i], p["nth"], p["positive_id"], p["positive_score"])
            for column, value in zip(out, (*(np.full(len(at), v) for v in once), name[at], row[at], scores[i, at])):
                out[column].append(value)
        return {c: np.concatenate([*v, np.zeros(0, np.int64)]).astype(np.int64) for c, v in out.items()}

    schema = "anchor long, anchor_id long, nth long, positive_id long, positive_score long, negative_id long, row long, negative_score long"
    found = _read(anchors, rows, zones, width, may_be_negative, negatives_in, schema)
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("negative_score"), "negative_id", "row")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
