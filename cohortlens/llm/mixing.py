"""Mix the sources of a corpus to target weights, by whole documents.

Each document gets a hash-random key. A source's key space is cut into about
sqrt(n) ranges of about sqrt(n) documents; range sums give the distributed
prefix sums, so only the one range in which a source's budget ends is sorted.
Budgets above a source's own size repeat the source in epochs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored, word_count


def _random_key(row: str, seed: int) -> Column:
    """A number in [0, 1) that depends only on the document's id and text."""
    bits = F.shiftrightunsigned(F.xxhash64(f"{row}.doc_id", f"{row}.text", F.lit(seed)), 11)
    return bits * F.lit(2.0**-53)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Adds each source's ``target`` to rows of (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    the total size by them. No target exceeds max_epochs times its source; what
    is above goes to the other sources by weight. That leaves every other
    source at one common level per unit of weight: the first level, with the
    sources ordered by the level at which they fill up, that the next source
    can hold. One row per source meets in one task here, never documents.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", "position")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(0))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sizes.withColumn("position", F.row_number().over(in_order) - 1)
        .withColumns({"weight": turn, "cap": cap})
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("level", left / weight_left)
        .withColumn("fits", F.when(F.col("room") >= F.col("level"), F.struct("room", "position", "level")))
        .withColumn("target", F.least("cap", F.col("weight") * F.min("fits").over(everywhere)["level"]))
        .drop("position", "weight", "cap", "room", "level", "fits")
    )


def _plan(range_sums: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """One row per source: its target, whole epochs, and the range and budget at which it is cut."""
    totals = range_sums.groupBy("source", "n_ranges").agg(F.sum("words").alias("source_size"))
    targets = (
        source_targets(totals, weights, max_epochs)
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1)))
        .withColumn("budget", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        range_sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets.select(F.col("source").alias("of"), "budget"), F.col("source").eqNullSafe(F.col("of")))
        .where(F.col("before") <= F.col("budget"))
        .groupBy("of")
        .agg(F.max("range").alias("cut_range"), F.max("before").alias("before_cut"))
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "n_ranges", "source_size", "target", "epochs", "cut_range", (F.col("budget") - F.col("before_cut")).alias("cut_budget")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of (doc_id, text, source, ...).

    Returns one row per document: ``row`` (its input columns as a struct, so
    that no extra column can clash), ``size`` in words, ``source_size``,
    ``target`` (words wanted from its source), ``copies`` and ``taken``
    (copies * size). A source's taken words differ from its target by at most
    half of the document at the cut.

    Null text counts 0 words. Null sources form a source of their own. Repeated
    rows count each time; of rows that tie in id and text any may be cut. A
    source without words keeps one copy of its documents, which cost nothing.
    An empty table gives an empty mix.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", _random_key("row", seed))
    size = word_count(F.col("row.text"))

    def in_ranges(sources: DataFrame) -> DataFrame:
        joined = rows.join(sources, F.col("row.source").eqNullSafe(F.col("source")))
        return joined.withColumn("range", F.floor(F.col("key") * F.col("n_ranges")))

    counts = rows.groupBy(F.col("row.source").alias("source")).agg(F.ceil(F.sqrt(F.count("*"))).alias("n_ranges"))
    range_sums = (
        in_ranges(stored(counts, "mix-counts")).groupBy("source", "n_ranges", "range").agg(F.sum(size).alias("words"))
    )
    planned = in_ranges(stored(_plan(stored(range_sums, "mix-ranges"), weights, max_epochs), "mix-plan"))

    settled = planned.where(F.col("range") != F.col("cut_range")).withColumns(
        {"size": size, "copies": F.col("epochs") + (F.col("range") < F.col("cut_range")).cast("long")}
    )
    by_key = Window.partitionBy("source").orderBy("key", "row.doc_id")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        planned.where(F.col("range") == F.col("cut_range"))
        .withColumn("size", size)
        .withColumn("middle", F.coalesce(F.sum("size").over(earlier), F.lit(0)) + F.col("size") / 2)
        .withColumn("copies", F.col("epochs") + (F.col("middle") < F.col("cut_budget")).cast("long"))
    )
    columns = ["row", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")]
    return settled.select(*columns).unionByName(cut.select(*columns))
