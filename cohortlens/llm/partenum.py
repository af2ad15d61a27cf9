"""Near-duplicate texts: an exact Jaccard join of word n-gram sets by PartEnum signatures.

Sets of n-grams with a Jaccard similarity of at least t differ in few elements: at
most (1 - t) / t of the smaller one's size. For sets of a band of sizes, the domain of
n-grams is cut into groups of partitions. There are so many groups that similar sets
have one in which no more than `spare` partitions differ, hence agree on some subset of
the others. The content of each such subset is a signature; similar sets share one. Subsets
without content would bring unrelated sets together, so they are none: a set with too many
of them is cut anew by another hash. In small sets every n-gram is a partition of its own.

Sets that share a signature are compared by parity sketches, which never overrate how
much two sets differ, and what is left by the sets themselves.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.components import components
from cohortlens.llm.tokens import mixed, run_hashes, slices, tidy, word_hashes, words_of

#: Sets of one signature are held back, to tell equal groups apart, up to this number.
HELD = 1024
#: N-grams, on each side, that one comparing task holds; a set counts as LEAST at least, which bounds their number too.
BLOCK, LEAST = 250_000, 250
#: Subsets that a small set may have as signatures.
ENUMERATED = 100
#: How often a set is cut anew before subsets without content count.
CUTS = 24
#: Bits of the filter that spares reading sets which no comparison needs.
FILTER_BITS = 1 << 23


class Band(NamedTuple):
    """How sets of `least` to `most` elements are cut into signatures."""

    least: int
    most: int
    groups: int
    slack: int  # so many groups may hold an empty subset before the set is cut anew
    subsets: np.ndarray  # (subsets, partitions): 1 for the partitions of each


def _spared(size: int, similarity: float) -> int:
    """How many elements a set of this size may have that a similar one lacks."""
    return int((1 - similarity) * size + 1e-9)


@functools.lru_cache(maxsize=8)
def small(similarity: float) -> int:
    """The largest size of sets that are enumerated element by element, together with the larger ones similar to them."""
    size = 0
    while size < 64:
        most = int((size + 1) / similarity + 1e-9)
        if sum(math.comb(most, r) for r in range(_spared(most, similarity) + 1)) > ENUMERATED:
            break
        size += 1
    return size


@functools.lru_cache(maxsize=256)
def _choices(size: int, chosen: int) -> np.ndarray:
    return np.array(list(combinations(range(size), chosen)), dtype=np.int64).reshape(math.comb(size, chosen), chosen)


def _enumerated(elements: np.ndarray, similarity: float) -> np.ndarray:
    """The signatures that a set shares with similar ones of which the smaller is small: what both may have in common."""
    hashed, least = mixed(elements), small(similarity)
    removed = range(max(0, len(elements) - least), _spared(len(elements), similarity) + 1)
    left = [hashed.sum(dtype=np.uint64) - hashed[_choices(len(elements), r)].sum(axis=1, dtype=np.uint64) for r in removed]
    return mixed(np.concatenate([np.zeros(0, dtype=np.uint64), *left]))


@functools.lru_cache(maxsize=8)
def bands(similarity: float) -> list[Band]:
    """Bands by ascending size, from the first that isn't small; similar sets have at least one in common."""
    found, least = [], small(similarity) + 1
    while least < 1 << 40:
        after = max(least + 1, int(least * 1.25))
        differ = int((1 - similarity) / similarity * (after - 1) + 1e-9)
        if differ:  # else similar sets are equal
            partitions, spare = (6, 3) if differ < 4 else (6, 2) if differ < 12 else (3, 1)
            needed = differ // (spare + 1) + 1
            slack = 0 if differ < 12 else 2 + needed // 6
            chosen = list(combinations(range(partitions), partitions - spare))
            subsets = np.array([[p in c for p in range(partitions)] for c in chosen], dtype=np.uint64)
            found.append(Band(least, int((after - 1) / similarity + 1e-9), needed + slack, slack, subsets))
        least = after
    return found


def signatures(elements: np.ndarray, similarity: float) -> np.ndarray:
    """The signatures of a set of hashed elements."""
    found = [np.zeros(0, dtype=np.uint64)]
    if 0 < len(elements) <= small(similarity) / similarity + 1e-9:
        found.append(_enumerated(elements, similarity))
    for band in bands(similarity):
        if band.least <= len(elements) <= band.most:
            n, hashed = band.groups * band.subsets.shape[1], elements + np.uint64(band.least)
            place = np.arange(band.groups * len(band.subsets), dtype=np.uint64).reshape(band.groups, -1)
            for cut in range(CUTS):
                hashed = mixed(hashed)
                cell = ((hashed >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
                content = np.zeros(n, dtype=np.uint64)
                np.add.at(content, cell, hashed)
                filled = np.bincount(cell, minlength=n).reshape(band.groups, -1).astype(np.uint64) @ band.subsets.T > 0
                codes = mixed(content.reshape(band.groups, -1) @ band.subsets.T + mixed(place + np.uint64(band.least << 32 | cut << 24)))
                # Of two similar sets, either shares a subset with content or both are sparse, and meet in a later cut.
                sparse = np.count_nonzero(~filled.all(axis=1)) > band.slack
                found.append(codes.ravel() if sparse and cut == CUTS - 1 else codes[filled])
                if not sparse:
                    break
    return np.concatenate(found)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of n words, A-Z taken as a-z.

    A text with fewer words has its whole sequence as the only run; one without words has none.
    """
    for start, end in slices(texts):
        words = words_of(texts.slice(start, end - start))
        hashes = word_hashes(words, fold_case=True)
        counts = np.diff(words.first)
        runs = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
        offsets = np.concatenate([[0], np.cumsum(runs)])
        begin = np.arange(offsets[-1]) + np.repeat(words.first[:-1] - offsets[:-1], runs)
        grams = run_hashes(hashes, begin, np.minimum(begin + n, np.repeat(words.first[1:], runs)))
        for i in range(end - start):
            yield np.unique(grams[offsets[i] : offsets[i + 1]])


def name_of(elements: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mixed(mixed(elements).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def sketch(elements: np.ndarray) -> bytes:
    """Parities of how many elements fall on each of at least twice as many bits."""
    bits = 64
    while bits < 2 * len(elements):
        bits *= 2
    return np.packbits(np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8).tobytes()


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, pa.int64())


def row_hash() -> Column:
    """A name of a row by its doc_id and text."""
    return F.xxhash64("doc_id", "text").alias("row_hash")


def _described(docs: DataFrame, n: int) -> DataFrame:
    """Per row its doc_id, the size and name of its set, and its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), name_of(s), sketch(s)) for s in shingle_sets(batch["text"], n)]
            sizes, names, sketches = zip(*sets) if sets else ((), (), ())
            columns = [batch["doc_id"], batch["row_hash"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row_hash", "n_shingles", "node", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", row_hash()).mapInArrow(tidy(describe), f"doc_id {kind}, row_hash long, n_shingles long, node long, sketch binary")


def _signed(docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """A row for each signature and set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, codes, names = set(), [], []
            for elements in shingle_sets(batch["text"], n):
                name = name_of(elements)
                if name not in done:  # copies add nothing
                    done.add(name)
                    codes.append(signatures(elements, similarity))
                    names.append(np.full(len(codes[-1]), name))
            if codes:
                yield pa.RecordBatch.from_arrays([_longs(np.concatenate(codes)), _longs(np.concatenate(names))], names=["code", "node"])

    return docs.select("text").mapInArrow(tidy(sign), "code long, node long")


def _groups(signed: DataFrame) -> DataFrame:
    """Sets that share a signature, as rows (party, node); equal groups mostly come once."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, node, open_code = np.zeros(0, np.int64), np.zeros(0, np.int64), None  # open_code: its first rows are out already

        def parties(code: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
            first = np.flatnonzero(np.diff(code, prepend=code[:1] - 1))
            size = np.diff(first, append=len(code))
            party = mixed(np.add.reduceat(mixed(node.view(np.uint64)), first)).view(np.int64) if len(first) else code[:0]
            whole = (size <= HELD) & (code[first] != open_code)
            party = np.repeat(np.where(whole, party, code[first]), size)
            keep = np.repeat((size > 1) | ~whole, size)
            pairs = np.unique(np.stack([party[keep], node[keep]]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["party", "node"])

        for batch in batches:
            code, node = np.concatenate([code, batch["code"].to_numpy()]), np.concatenate([node, batch["node"].to_numpy()])
            fresh = np.ones(len(code), dtype=bool)
            fresh[1:] = (code[1:] != code[:-1]) | (node[1:] != node[:-1])
            code, node = code[fresh], node[fresh]
            cut = int(np.searchsorted(code, code[-1])) if len(code) else 0  # the last signature may go on
            if len(code) - cut > HELD:
                yield parties(code, node)
                open_code = code[-1]
                code, node = code[-1:], node[-1:]
            elif cut:
                yield parties(code[:cut], node[:cut])
                code, node = code[cut:], node[cut:]
        if len(code):
            yield parties(code, node)

    return signed.repartition("code").sortWithinPartitions("code", "node").mapInArrow(tidy(meet), "party long, node long").distinct()


def _linked(members: DataFrame, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect what `compare` finds alike among the members of each party.

    Takes (party, node, size, data). A large party is cut into blocks. Each is compared by a
    task of its own, together with the party's lead, one member that all blocks get. Members
    linked to the lead, directly or through others, need no comparison with each other; the
    rest are compared with all. A task returns a link per member at most.
    """
    weight = F.greatest("size", F.lit(LEAST))
    blocks_of = lambda weight: F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / BLOCK).cast("int")
    block_in = lambda blocks: F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1))).cast("int")
    parties = members.groupBy("party").agg(blocks_of(weight).alias("blocks"), F.min("node").alias("lead"))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("leads", "descending")])
        alike = compare(table)
        np.fill_diagonal(alike, True)
        names, lowest = table["node"].to_numpy(), np.arange(len(alike))
        while True:
            reached = np.array([lowest[row].min() for row in alike], dtype=np.int64)
            if (reached == lowest).all():
                break
            lowest = reached
        joined = lowest != np.arange(len(alike))
        return pa.table({"party": table["party"].filter(pa.array(joined)), "a": pa.array(names[joined]), "b": pa.array(names[lowest[joined]])})

    leads = F.col("node") == F.col("lead")
    every = F.when(leads, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block_in(F.col("blocks"))))
    dealt = members.join(parties, "party").select("party", F.explode(every).alias("block"), "node", "size", "data", leads.alias("leads"))
    links = stored(dealt.groupBy("party", "block").applyInArrow(link, "party long, a long, b long"), "links")

    large = stored(parties.where("blocks > 1"), "large-parties")
    if large.isEmpty():
        return links.select("a", "b")
    near = links.join(large, "party").where("b = lead").select("party", F.col("a").alias("node"), F.lit(True).alias("near")).distinct()
    marked = members.join(large, "party").join(near, ["party", "node"], "left").withColumn("far", F.col("near").isNull() & ~leads)
    sides = marked.groupBy("party").agg(blocks_of(F.when(F.col("far"), weight)).alias("far_blocks"), blocks_of(F.when(~F.col("far"), weight)).alias("near_blocks"))
    own = F.when(F.col("far"), block_in(F.col("far_blocks"))).otherwise(F.col("far_blocks") + block_in(F.col("near_blocks")))
    others = F.col("far_blocks") + F.when(F.col("far"), F.col("near_blocks")).otherwise(0) - 1
    paired = (
        marked.join(sides.where("far_blocks > 0"), "party")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), others)))
        .select("party", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "size", "data", F.lit(False).alias("leads"))
    )
    rest = paired.groupBy("party", "low", "high").applyInArrow(link, "party long, a long, b long")
    return links.unionByName(rest).select("a", "b")


def sketches_fit(table: pa.Table, similarity: float) -> np.ndarray:
    """Which pairs of sets may be similar, by what their sketches differ in at least."""
    sketches = [np.frombuffer(s, dtype=np.uint64) for s in table["data"].to_pylist()]
    width = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])
    sizes = table["size"].to_numpy()
    most = (1 - similarity) / (1 + similarity) * (sizes[:, None] + sizes[None, :]) + 1e-6
    return np.stack([np.bitwise_count(folded ^ row).sum(axis=1, dtype=np.int64) for row in folded]) <= most


def sets_similar(table: pa.Table, similarity: float) -> np.ndarray:
    """Which pairs of sets are similar, by their elements."""
    sets = table["data"].combine_chunks()
    lengths = sets.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    _, element = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(element, kind="stable")
    row, element = row[order], element[order]
    shared = np.zeros((len(lengths), len(lengths)))
    for start in range(0, int(element.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(element, [start, start + 4096]))
        held = np.zeros((len(lengths), 4096), dtype=np.float32)
        held[row[part], element[part] - start] = 1
        shared += held @ held.T
    together = lengths[:, None] + lengths[None, :] - shared
    return shared >= similarity * together - 1e-6


def _sets_of(docs: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """The elements (node, data) of the named sets.

    A bit map of fixed size tells tasks which sets may be named, so that few others are moved.
    """
    at = F.pmod("node", F.lit(FILTER_BITS))
    parts = nodes.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros(((FILTER_BITS >> 15) + 2, 4096), dtype=np.uint8)
    for part in parts.collect():  # 257 rows of 4 KB at most
        bits[part.part] = np.frombuffer(part.bits, dtype=np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for elements in shingle_sets(batch["text"], n):
                name = name_of(elements)
                position = name % FILTER_BITS - 1
                part, bit = (position // 32768 + 1, position % 32768) if position >= 0 else (0, 0)
                if name not in found and bits[part, bit >> 3] >> (bit & 7) & 1:
                    found[name] = elements.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], names=["node", "data"])

    read_sets = docs.select("text").mapInArrow(tidy(read), "node long, data array<long>")
    return read_sets.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def near_duplicates(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """Which of the documents (doc_id, text) are linked, directly or through others.

    Two documents link when their sets of distinct n-word runs have at least the given
    Jaccard similarity. Returns one row per input row: doc_id, n_shingles (size of the
    set), component_id (the smallest doc_id reachable by links, itself included),
    group (a name of what is linked, null for an empty set) and row_hash.

    A text without words, or a null one, has an empty set and links with nothing. Equal
    sets always link, so repeated rows do. A null doc_id gets the smallest other
    doc_id of its component, or null. Other columns are ignored. No rows give none.
    """
    described = stored(_described(docs, n), "shingle-sets")
    sizes = described.where("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("data"))
    met = stored(_groups(_signed(docs, n, similarity)), "parties").join(sizes, "node")
    maybe = components(_linked(met, lambda t: sketches_fit(t, similarity)))
    members = stored(maybe.unionByName(maybe.select(F.col("root").alias("node"), "root").distinct()), "candidates")
    sets = _sets_of(docs, members.select("node"), n)
    together = members.join(sets, "node").select(F.col("root").alias("party"), "node", F.size("data").alias("size"), "data")
    links = components(_linked(together, lambda t: sets_similar(t, similarity)))

    grouped = (
        described.drop("sketch")
        .join(links, "node", "left")
        .select("doc_id", "n_shingles", "row_hash", F.coalesce("root", "node").alias("root"))
    )
    first = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    known = F.col("n_shingles") > 0
    return grouped.join(first, "root", "left").select(
        "doc_id",
        "n_shingles",
        F.when(known, F.col("first")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(known, F.col("root")).alias("group"),
        "row_hash",
    )


def without_copies(docs: DataFrame, n: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents but for near copies: of each group, the row of the smallest doc_id stays.

    Ties go to one text, and of repeated rows one stays. Texts without words all stay.
    """
    groups = stored(near_duplicates(docs, n, similarity).where("group is not null"), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    best = groups.groupBy("group").agg(F.min(order)["row_hash"].alias("best"), F.count("*").alias("members")).where("members > 1")
    marks = groups.join(best, "group").groupBy("row_hash").agg(F.first(F.col("row_hash") == F.col("best")).alias("stays"), F.count("*").alias("rows"))
    rows = docs.select(F.struct("*").alias("row"), row_hash()).join(marks.where("not stays or rows > 1"), "row_hash", "left")
    single, repeated = rows.where("stays is null"), rows.where("stays").dropDuplicates(["row_hash"])
    return single.select("row.*").unionByName(repeated.select("row.*"))
