"""Document fingerprints by spot signatures: chains of content words that follow common words.

Common words are spread evenly over running text but rare in menus and other additions
around it. Each one starts a chain of the next few words that are not common themselves.
The set of chains is the fingerprint, and the Jaccard similarity of two sets tells how
alike the texts are. Sets of too different sizes can't be similar, so a search compares
only neighbouring ranges of set size, and in them only sets that share a rare chain.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import run_hashes, word_hashes, words_of

#: Frequent words of English, German, French and Spanish.
COMMON = (
    "a an and are as at be by for from had has have in is it of on or that the this to was were which with "
    "das dem den der des die ein eine einer für im ist mit nicht sich sind und von war zu "
    "au aux ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "con del el ella en es la las los no para por que se su una y"
).split()
#: Words of a chain.
CHAIN = 3
#: Digits that stand for a chain in a fingerprint.
_DIGITS = 8


@functools.cache
def _common() -> np.ndarray:
    return word_hashes(words_of(pa.array(COMMON)), fold_case=True)


def spots(text: str | None) -> np.ndarray:
    """The sorted 32-bit hashes of a text's distinct chains.

    A text with words but no chain counts as one chain; one without words has none.
    """
    own = word_hashes(words_of(pa.array([text or ""])), fold_case=True)
    frequent = np.isin(own, _common())
    content = own[~frequent]
    start = np.cumsum(~frequent)[frequent]  # the first content word after each common one
    start = np.unique(start[start + CHAIN <= len(content)])
    if len(own) and not len(start):
        return (run_hashes(own, np.array([0]), np.array([len(own)])) >> np.uint64(32)).astype(np.uint32)
    return np.unique((run_hashes(content, start, start + CHAIN) >> np.uint64(32)).astype(np.uint32))


def fingerprint(chains: np.ndarray) -> str:
    """A set of chains as text: eight hexadecimal digits for each, ascending."""
    return chains.astype(">u4").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets; 1 for two empty ones."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of each row of (doc_id, text)."""
    marked = F.pandas_udf(lambda texts: pd.Series([fingerprint(spots(t)) for t in texts], dtype=object), "string")
    return docs.select("doc_id", marked("text").alias("fingerprint"))


def similar_pairs(prints: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Pairs (a, b, likeness) of distinct fingerprints that are similar, given (doc_id, fingerprint).

    Equal fingerprints are compared once: a and b are the smallest ids that have them.
    Empty ones are similar to nothing. Sizes are cut into ranges so that similar sets lie
    in the same or in neighbouring ones. A set joins others by its rarest chains only, so
    many that two similar sets must share one of them.
    """
    sets = (
        prints.where("fingerprint != ''")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"))
        .select("id", F.expr(f"regexp_extract_all(fingerprint, '.{{{_DIGITS}}}', 0)").alias("chains"))
        .withColumn("range", F.floor(F.log(F.size("chains").cast("double")) / F.lit(-float(np.log(similarity))) + 1e-9))
    )
    every = sets.select("id", "range", F.size("chains").alias("n"), F.explode("chains").alias("chain"))
    frequency = every.groupBy("chain").agg(F.count("*").alias("found"))
    rarest = Window.partitionBy("id").orderBy("found", "chain")
    needed = F.col("n") - F.ceil(F.col("n") * F.lit(similarity) - 1e-9) + 1
    keys = every.join(frequency, "chain").withColumn("nth", F.row_number().over(rarest)).where(F.col("nth") <= needed)
    left = keys.select(F.col("id").alias("a"), "chain", F.explode(F.array(*[F.col("range") + i for i in (-1, 0, 1)])).alias("range"))
    pairs = left.join(keys.select(F.col("id").alias("b"), "chain", "range"), ["chain", "range"]).where("a < b").select("a", "b").distinct()
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("chains").alias("left")), "a").join(sets.select(F.col("id").alias("b"), F.col("chains").alias("right")), "b")
    alike = F.size(F.array_intersect("left", "right")) / F.size(F.array_union("left", "right"))
    return both.select("a", "b", alike.alias("likeness")).where(F.col("likeness") >= similarity - 1e-9)


def against_next(docs: DataFrame, most_ranges: int = 1000) -> DataFrame:
    """Compares every text of (doc_id, text) with an edited one and with its neighbour.

    The neighbour is the next row by descending doc_id, after the last one the first;
    equal ids are ordered by text, null ids come last. The edited text is the text with
    its last floor(n_chars / 2) characters replaced by the first as many of the neighbour.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next, the likeness to the fingerprint of the edited text and the neighbour.

    Null texts count as empty; two empty texts are wholly alike. No rows give none.

    Rows are cut at some of the ids into ranges, which tasks read as streams; the rows at
    a cut also end the range before it, as the neighbours of its last row.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    wanted = min(most_ranges, 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    share = [i / wanted for i in range(1, wanted)]
    known = docs.agg(F.percentile_approx("doc_id", share, 10 * wanted).alias("cuts"), F.max("doc_id").alias("top")).first()
    cuts = sorted({*(known.cuts or []), known.top} - {None}, reverse=True)  # one id for each range
    ranges = len(cuts) or 1
    first_ids = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array(F.lit(None).cast("long"))
    own = F.when(F.col("doc_id").isNull(), ranges - 1).otherwise(F.size(F.filter(first_ids, lambda c: c >= F.col("doc_id"))) - 1)
    before = F.when(F.col("doc_id").isin(cuts) if cuts else F.lit(True), F.pmod(own - 1, F.lit(ranges)))
    placed = docs.withColumn("place", F.explode(F.array(F.struct(own.alias("range"), F.lit(False).alias("guest")), F.struct(before.alias("range"), F.lit(True).alias("guest")))))
    in_order = (
        placed.select("doc_id", "text", "place.range", "place.guest")
        .where("range is not null")
        .repartition(F.col("range"))
        .sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    columns = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before, not a guest, with its chains
        for batch in batches:
            out = []
            for doc_id, text, place, guest in zip(*[c.to_pylist() for c in batch.columns]):
                chains = spots(text)
                if last and last[2] == place:
                    half = len(last[1]) // 2
                    edited = last[1][: len(last[1]) - half] + text[:half]
                    changed = spots(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    out.append((last[0], len(last[1]), digest, fingerprint(last[3]), fingerprint(changed), likeness(last[3], changed), likeness(last[3], chains)))
                last = None if guest else (doc_id, text, place, chains)
            if out:
                kinds = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return in_order.mapInArrow(compare, columns)
