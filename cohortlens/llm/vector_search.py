"""Exact top-k search by inner product, as columnar branch and bound.

Queries and candidates are dealt over a grid of cells of bounded size. In a cell
the candidates lie in vertical layout, one row per dimension. For each query the
products accumulate block by block of dimensions; what the remaining dimensions
can still add is bounded by the norms left on both sides, and candidates that
can no longer reach the query's k-th best score are dropped before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored

#: Dimensions taken in one step.
BLOCK = 16
#: Rows of a grid cell: queries on one side, candidates on the other.
CELL_QUERIES, CELL_CANDIDATES = 2048, 4096

RESULT = "query_row long, query_id long, vec_id long, row_id long, score long"


def quantized(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if any is null or not finite, or without a vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int, kind: type) -> np.ndarray:
    """Vectors as columns, shorter ones filled up with zeros."""
    flat = vectors.combine_chunks()
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False)
    column = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((width, len(lengths)), dtype=kind)
    out[np.arange(len(column)) - np.repeat(np.cumsum(lengths) - lengths, lengths), column] = flat.flatten().to_numpy()
    return out


def _left(vertical: np.ndarray) -> np.ndarray:
    """Norms of what each column still has from each block of dimensions on."""
    squares = np.add.reduceat(vertical.astype(np.float64) ** 2, np.arange(0, len(vertical), BLOCK), axis=0)
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])


def search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of a cell for each of its queries, ties to smaller ids."""
    found: list[tuple[np.ndarray, ...]] = []
    widths = [v.combine_chunks().value_lengths() for v in (queries["vector"], candidates["vector"])]
    width = max([1, *(x for w in widths for x in (w.to_pylist() or [0]))])
    values = [np.abs(v.combine_chunks().flatten().to_numpy().astype(np.float64)).max(initial=0) for v in (queries["vector"], candidates["vector"])]
    kind = np.float64 if values[0] * values[1] * width < 2**53 else np.int64  # floats are exact up to there, and faster
    rows, ids = candidates["row_id"].to_numpy(), candidates["vec_id"].to_numpy()
    vertical = _matrix(candidates["vector"], width, kind)
    order = np.argsort(-(vertical.astype(np.float64) ** 2).sum(axis=0), kind="stable")
    rows, ids, vertical = rows[order], ids[order], np.ascontiguousarray(vertical[:, order])
    left, asked = _left(vertical), _matrix(queries["vector"], width, kind)
    asked_left = _left(asked)
    pilot = vertical[:, : 16 * k]  # long vectors tend to score high: their scores give a first bound
    for at, (row, name) in enumerate(zip(queries["row_id"].to_pylist(), queries["vec_id"].to_pylist())):
        query = asked[:, at]
        first = (query @ pilot)[rows[: pilot.shape[1]] != row]
        reach = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else -np.inf
        alive = np.flatnonzero(rows != row)
        score = np.zeros(len(alive), dtype=kind)
        for block, start in enumerate(range(0, width, BLOCK)):
            rest = asked_left[block, at] * left[block, alive]
            fits = score + rest * (1 + 1e-9) + 1e-6 >= reach
            if not fits.all():
                alive, score = alive[fits], score[fits]
            part = vertical[start : start + BLOCK]
            score = score + query[start : start + BLOCK] @ (part if len(alive) == part.shape[1] else part[:, alive])
        best = np.lexsort((rows[alive], ids[alive], -score))[:k]
        n = len(best)
        found.append((np.full(n, row), np.full(n, name), ids[alive[best]], rows[alive[best]], score[best].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 5
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_row", "query_id", "vec_id", "row_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    Takes (vec_id, vector: array<long>); returns query_id, rank from 1, vec_id
    and score, ties to the smaller vec_id. Rows with a null vector take no part.
    A repeated vec_id is searched and found once per row; a query never finds its
    own row, but may find a copy of it. Shorter vectors count as filled up with
    zeros. Fewer than k other rows are all returned; no rows give no result.
    """
    whole = vectors.where(F.col("vector").isNotNull()).select(
        "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"), F.monotonically_increasing_id().alias("row_id")
    )
    rows = stored(whole, "vectors")  # row ids must not change between the two sides
    n = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = (1 + n[1] // CELL_QUERIES, 1 + n[0] // CELL_CANDIDATES)
    spread = lambda parts: F.pmod(F.xxhash64("row_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    queries = rows.where("is_query").select("vec_id", "vector", "row_id", spread(across).alias("q"), every(down).alias("c"))
    # Metadata sets the candidates' columns apart from the queries', of the same table: else
    # columns that the result's reader doesn't ask for are pruned on one side alone.
    apart = [F.col(c).alias(c, metadata={"side": "candidates"}) for c in ("vec_id", "vector", "row_id")]
    candidates = rows.select(*apart, spread(down).alias("c"), every(across).alias("q"))
    found = (
        queries.groupBy("q", "c")
        .cogroup(candidates.groupBy("q", "c"))
        .applyInArrow(lambda a, b: search_cell(a, b, k), RESULT)
    )
    best_first = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
