"""Passages that occur more than once in a corpus: where to look for them, and their removal.

A text is a row of units: bytes, or words. Of the runs of a few units within a window,
the one of least hash is the window's anchor. Equal windows have equal anchors, so only
windows whose anchor occurs again can be repeated. What such windows cover, the phrase,
is short, and equal phrases are looked at once, however many texts hold them. How phrases
are searched for repeated windows is up to the caller. Only where an anchor has more phrases
than are searched together, such as at the edges of a notice that many texts hold, their
windows are compared one by one, so that no search grows with the anchor's frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.tokens import give_back, mixed, run_hashes, slices, tidy, utf8, word_hashes, words_of

#: Bits of a position; no string is longer.
_PLACE = np.uint64(31)
#: Bytes of phrases that are searched together, on average; an anchor with more is not searched.
SHARD = 2 << 20
_ANCHOR = "code long, node long, first long, last long"


class Units(NamedTuple):
    """Texts as units: `first[i]:first[i + 1]` are those of text i."""

    values: np.ndarray
    first: np.ndarray


def bytes_of(texts: pa.Array) -> Units:
    return Units(*utf8(texts))


def hashed_words_of(texts: pa.Array) -> Units:
    words = words_of(texts)
    return Units(word_hashes(words), words.first)


def anchors(units: Units, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """The anchors of all windows, left to right: hash, text, the first and last window that has it, and whether it recurs in them.

    In repetitive text the anchor goes on recurring; its windows are then parted as if they
    had one anchor each, into phrases that are mostly equal.
    """
    empty = np.zeros(0, dtype=np.int64)
    if len(units.values) < window:
        return empty.astype(np.uint64), empty, empty, empty, empty.astype(bool)
    start = np.arange(len(units.values) - gram + 1)
    hashes = run_hashes(units.values.astype(np.uint64) + np.uint64(1), start, start + gram)
    least = (hashes >> _PLACE << _PLACE) | start.astype(np.uint64)
    width, span = window - gram + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & ((np.uint64(1) << _PLACE) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(units.first) - 1), np.diff(units.first))[: len(at)]
    whole = np.arange(len(at)) + window <= units.first[text + 1]
    code = hashes[at]
    begins = whole.copy()
    begins[1:] &= (code[1:] != code[:-1]) | (text[1:] != text[:-1])
    place = np.arange(len(at))
    begins |= whole & ((place - np.maximum.accumulate(np.where(begins, place, 0))) % width == 0)
    ends = whole.copy()
    ends[:-1] &= begins[1:] | ~whole[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return code[first], text[first], first - units.first[text[first]], last - units.first[text[first]], at[first] != at[last]


def _text_name(text: Column) -> Column:
    return F.xxhash64(text)


def _repeated(rows: DataFrame) -> DataFrame:
    """Of (code, node, first, last, known) those whose code occurs in another row; equal rows count once.

    Rows of a code meet in one task, but for those whose code is known to occur again
    already: of them one for each batch is enough there, and the others go anywhere.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), dtype=np.int64)
        before = None  # code of the row before the held ones
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            fresh = np.ones(rows.shape[1], dtype=bool)
            fresh[1:] = (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)
            rows = rows[:, fresh]
            code = rows[0]
            same = code[1:] == code[:-1]
            again = rows[4] > 0
            again[1:] |= same
            again[:-1] |= same
            if len(code) and before == code[0]:
                again[0] = True
            out, held = rows[:4, :-1][:, again[:-1]], rows[:, -1:]
            before = code[-2] if len(code) > 1 else before
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["code", "node", "first", "last"])
        if held.shape[1] and (held[4, 0] or before == held[0, 0]):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[:4]], names=["code", "node", "first", "last"])

    place = F.when(F.col("known") == 2, F.xxhash64("code", "node", "first")).otherwise(F.col("code"))
    return rows.repartition(place).sortWithinPartitions("code", "node", "first", "last", F.desc("known")).mapInArrow(tidy(stream), _ANCHOR)


def _windows(docs: DataFrame, units_of: Callable[[pa.Array], Units], window: int, gram: int) -> DataFrame:
    """Anchors of every text as (code, node, first, last, known).

    `known` is 0 for a code that occurs once in a batch, else 1 for its first row and 2 for others;
    it is at least 1 where the code recurs within the row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["node"].to_numpy()
            for start, end in slices(batch["text"], 1 << 20):
                code, text, first, last, recurs = anchors(units_of(batch["text"].slice(start, end - start)), window, gram)
                rows = np.stack([code.view(np.int64), names[start:end][text], first, last, recurs])
                *rows, recurs = np.unique(rows, axis=1) if len(np.unique(names[start:end])) < end - start else rows  # copies add nothing
                _, at, which, counts = np.unique(rows[0], return_index=True, return_inverse=True, return_counts=True)
                known = np.where(counts[which] > 1, 2, recurs)
                known[at[counts > 1]] = 1
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in [*rows, known]], names=["code", "node", "first", "last", "known"])

    rows = docs.where("text is not null").select(_text_name(F.col("text")).alias("node"), "text")
    return rows.mapInArrow(tidy(find), f"{_ANCHOR}, known long")


def _phrases(docs: DataFrame, wanted: DataFrame, units_of: Callable[[pa.Array], Units], window: int) -> DataFrame:
    """What the wanted windows cover: (node, first, code, phrase: a name of the data, data)."""
    places = wanted.groupBy("node").agg(F.collect_list(F.struct("code", "first", "last")).alias("places"))  # of one text
    texts = docs.where("text is not null").select(_text_name(F.col("text")).alias("node"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest = None
        for whole in batches:
            for start, end in slices(whole["text"], 1 << 20):
                batch = whole.slice(start, end - start)
                units = units_of(batch["text"])
                names, out = batch["node"].to_numpy(), []
                for i, places in enumerate(batch["places"]):
                    if names[i] != latest:  # copies come one after another, and add nothing
                        latest = names[i]
                        text = units.values[units.first[i] : units.first[i + 1]]
                        fields = [places.values.field(f).to_numpy() for f in ("code", "first", "last")]
                        out += [(latest, first, code, text[first : last + window].tobytes()) for code, first, last in zip(*fields)]
                columns = list(zip(*out)) or [[]] * 4
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["node", "first", "code", "data"])

    found = texts.join(places, "node").mapInArrow(tidy(cut), "node long, first long, code long, data binary")
    return found.select("node", "first", "code", F.xxhash64("code", "data").alias("phrase"), "data")


def _crowded(phrases: DataFrame) -> DataFrame:
    """The codes whose distinct phrases have more than SHARD bytes; there are few."""
    distinct = phrases.groupBy("code", "phrase").agg(F.max(F.length("data")).alias("bytes"))
    return distinct.groupBy("code").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > SHARD).select("code")


def _compared(distinct: DataFrame, kind: np.dtype, window: int) -> DataFrame:
    """What repeated windows cover in (phrase, data, twice), as (phrase, begin, finish), by a hash of every window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                data = batch["data"].to_pylist()
                lengths = np.array([len(d) // kind.itemsize for d in data], dtype=np.int64)
                first = np.cumsum(lengths) - lengths
                which = np.repeat(np.arange(len(data)), lengths - window + 1)  # no phrase is shorter than a window
                begin = np.arange(len(which)) - (first - np.arange(len(data)) * (window - 1))[which]
                start = first[which] + begin
                hashes = run_hashes(np.frombuffer(b"".join(data), dtype=kind).astype(np.uint64) + np.uint64(1), start, start + window)
                columns = [pa.array(hashes.view(np.int64)), batch["phrase"].take(pa.array(which)), pa.array(begin), batch["twice"].take(pa.array(which))]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "phrase", "begin", "twice"])

    windows = distinct.select("phrase", "data", "twice").mapInArrow(tidy(cut), "window long, phrase long, begin long, twice boolean")
    again = windows.groupBy("window").agg((F.max("twice") | (F.count("*") > 1)).alias("again")).where("again").select("window")
    in_phrase = Window.partitionBy("phrase").orderBy("begin")
    runs = windows.join(again, "window", "left_semi").select("phrase", "begin", (F.col("begin") - F.row_number().over(in_phrase)).alias("run"))
    return runs.groupBy("phrase", "run").agg(F.min("begin").alias("begin"), (F.max("begin") + window).alias("finish")).drop("run")


def repeated_spans(
    docs: DataFrame,
    units_of: Callable[[pa.Array], Units],
    window: int,
    gram: int,
    search: Callable[[list[bytes], np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """Where each text has windows that start anywhere else too, as (node, copies, spans).

    `node` names a text by its hash, `copies` says how many rows have it, and `spans`
    lists the covered units as bounds (begin, finish), which may overlap; it is null if
    there are none. `search` gets phrases and whether each occurs more than once. It
    returns, for every run of repeated windows, its phrase's index and the bounds of
    what the run covers there.
    """
    anchored = _repeated(_windows(docs, units_of, window, gram))
    phrases = stored(_phrases(docs, stored(anchored, "anchors"), units_of, window), "phrases")
    distinct = lambda some: some.groupBy("phrase").agg(F.first("code").alias("code"), F.first("data").alias("data"), (F.count("*") > 1).alias("twice"))
    total = phrases.agg(F.coalesce(F.sum(F.length("data")), F.lit(0))).first()[0]

    def run(table: pa.Table) -> pa.Table:
        which, begin, finish = search(table["data"].to_pylist(), table["twice"].to_numpy())
        names = table["phrase"].to_numpy()[which]
        give_back()
        return pa.table({"phrase": pa.array(names, pa.int64()), "begin": pa.array(begin, pa.int64()), "finish": pa.array(finish, pa.int64())})

    crowded = stored(_crowded(phrases), "crowded-anchors")
    any_crowded = not crowded.isEmpty()
    rest = phrases.join(F.broadcast(crowded), "code", "left_anti") if any_crowded else phrases
    sharded = distinct(rest).withColumn("shard", F.pmod(F.xxhash64("code"), F.lit(1 + total // SHARD)))
    covered = sharded.groupBy("shard").applyInArrow(run, "phrase long, begin long, finish long")
    if any_crowded:
        kind = units_of(pa.array([""])).values.dtype
        covered = covered.union(_compared(distinct(phrases.join(F.broadcast(crowded), "code", "left_semi")), kind, window))
    spans = (
        phrases.select("node", "first", "phrase")
        .join(covered, "phrase")
        .groupBy("node")
        .agg(F.collect_list(F.struct((F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("finish")).alias("finish"))).alias("spans"))
    )
    copies = docs.where("text is not null").groupBy(_text_name(F.col("text")).alias("node")).agg(F.count("*").alias("copies"))
    return copies.join(spans, "node", "left")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each row as (row: its columns, text, copies, spans); for null texts the last two are null."""
    rows = docs.select(F.struct("*").alias("row"), F.when(F.col("text").isNotNull(), _text_name(F.col("text"))).alias("node"))
    return rows.join(spans, "node", "left").select("row", F.col("row.text").alias("text"), "copies", "spans")


def removed(n_units: int, window: int, copies: int | None, spans: pa.Scalar) -> np.ndarray:
    """Which units of a text go: all if it has a copy and holds a window, else what spans cover."""
    if (copies or 0) > 1 and n_units >= window:
        return np.ones(n_units, dtype=bool)
    edges = np.zeros(n_units + 1, dtype=np.int64)
    if spans.is_valid:
        np.add.at(edges, spans.values.field("begin").to_numpy(), 1)
        np.add.at(edges, spans.values.field("finish").to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of true values."""
    edges = np.diff(flags.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
