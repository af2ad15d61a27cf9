"""Removal of repeated byte strings by suffix arrays, built by external induced sorting.

Phrases that may recur are dealt to shards, and the suffixes of a shard are sorted: first
those at the left-most of each ascending stretch, by the substrings between them, then all
others, each induced from the one that follows it. For every first byte a queue on disk
holds the positions whose turn is to come; as suffixes arrive in order, the queue of the
least byte always begins with the least suffix. Memory holds the text and one queue.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.passages import bytes_of, removed, repeated_spans, runs_of, with_spans
from cohortlens.llm.tokens import run_hashes, slices, tidy, utf8

#: Bytes of the runs that anchor a window.
GRAM = 40
#: Positions that a queue keeps in memory.
IN_MEMORY = 1 << 18


class Queues:
    """First-in-first-out queues of positions, one for each byte; long ones lie on disk."""

    def __init__(self) -> None:
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
        self.sizes = np.zeros(256, dtype=np.int64)
        self.files: dict[int, object] = {}

    def push(self, keys: np.ndarray, positions: np.ndarray) -> None:
        """Appends each position to the queue of its key, in order."""
        order = np.argsort(keys, kind="stable")
        counts = np.bincount(keys, minlength=256)
        ends = np.cumsum(counts)
        for key in np.flatnonzero(counts).tolist():
            self.waiting[key].append(positions[order[ends[key] - counts[key] : ends[key]]])
            self.sizes[key] += counts[key]
            if self.sizes[key] > IN_MEMORY:
                if key not in self.files:
                    self.files[key] = tempfile.TemporaryFile()
                for part in self.waiting[key]:
                    part.tofile(self.files[key])
                self.waiting[key], self.sizes[key] = [], 0

    def pop(self, key: int) -> np.ndarray:
        """All that waits in a queue, which is empty then."""
        parts = self.waiting[key]
        self.waiting[key], self.sizes[key] = [], 0
        if key in self.files:
            with self.files.pop(key) as file:
                file.seek(0)
                parts = [np.fromfile(file, dtype=np.int32), *parts]
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)


def _induce(text: np.ndarray, ascends: np.ndarray, known: np.ndarray) -> Iterator[np.ndarray]:
    """All positions in descending order of their suffixes, from the sorted `known` ones."""
    to_come, seeds, descending = Queues(), Queues(), Queues()
    seeds.push(text[known], known)
    last = np.array([len(text) - 1], dtype=np.int32)  # the shortest suffix descends, to the end
    if not ascends[-1]:
        to_come.push(text[last], last)

    def before(positions: np.ndarray, ascending: bool) -> np.ndarray:
        previous = positions[positions > 0] - 1
        return previous[ascends[previous] == ascending]

    for byte in range(256):
        wave = to_come.pop(byte)
        while len(wave):
            descending.push(text[wave], wave)
            following = before(wave, False)
            to_come.push(text[following], following)
            wave = to_come.pop(byte)
        following = before(seeds.pop(byte), False)
        to_come.push(text[following], following)
    for byte in range(255, -1, -1):
        wave = to_come.pop(byte)
        while len(wave):
            yield wave
            following = before(wave, True)
            to_come.push(text[following], following)
            wave = to_come.pop(byte)
        wave = descending.pop(byte)[::-1]
        yield wave
        following = before(wave, True)
        to_come.push(text[following], following)


def sorted_suffixes(text: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The positions of a text in descending order of the suffixes there, by `depth` bytes at least."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change + 1] > text[change], False)
    ascends = np.repeat(rises, np.diff(np.concatenate([[-1], change, [len(text) - 1]])))
    seeds = (np.flatnonzero(ascends[1:] & ~ascends[:-1]) + 1).astype(np.int32)
    if len(seeds) > 1:
        # Inducing from unsorted seeds sorts the substrings from each seed to the next.
        is_seed = np.zeros(len(text), dtype=bool)
        is_seed[seeds] = True
        ordered = np.concatenate([part[is_seed[part]] for part in _induce(text, ascends, seeds)])[::-1]
        number = np.zeros(len(text), dtype=np.int32)
        number[seeds] = np.arange(len(seeds))
        ordered = number[ordered]
        ends = np.append(seeds[1:] + 1, len(text))
        same = run_hashes(text.astype(np.uint64) + np.uint64(1), seeds, ends)[ordered]
        rank = np.zeros(len(seeds), dtype=np.int64)
        rank[ordered] = np.cumsum(np.append(False, same[1:] != same[:-1]))
        # Ranks of twice as many substrings at a time, until they cover the depth or all differ.
        reach = 1
        while rank.max() < len(seeds) - 1:
            if reach < len(seeds) and (seeds[reach:] - seeds[:-reach]).min() >= depth:
                break
            after = np.zeros(len(seeds), dtype=np.int64)
            after[: -reach or None] = rank[reach:] + 1 if reach < len(seeds) else 0
            pair = rank * (len(seeds) + 1) + after
            order = np.argsort(pair, kind="stable")
            rank[order] = np.cumsum(np.append(False, pair[order[1:]] != pair[order[:-1]]))
            reach *= 2
        seeds = seeds[np.argsort(rank, kind="stable")]
    yield from _induce(text, ascends, seeds)


def repeats(phrases: list[bytes], twice: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bounds of what repeated windows cover in each phrase, by the order of all suffixes."""
    lengths = np.array([len(p) for p in phrases], dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"".join(phrases), dtype=np.uint8)
    phrase = np.repeat(np.arange(len(phrases)), lengths)
    fits = np.arange(len(text)) + window <= (first + lengths)[phrase]
    recurs = fits & twice[phrase]
    start = np.flatnonzero(fits)
    hashes = np.zeros(len(text), dtype=np.uint64)
    hashes[start] = run_hashes(text, start, start + window)
    latest = np.zeros(0, dtype=np.int32)
    for part in sorted_suffixes(text, window):
        part = np.concatenate([latest, part[fits[part]]])
        alike = hashes[part[1:]] == hashes[part[:-1]]
        recurs[part[1:][alike]] = True
        recurs[part[:-1][alike]] = True
        latest = part[-1:]
    begin, end = runs_of(recurs)
    which = phrase[begin]
    return which, begin - first[which], end - 1 + window - first[which]


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Removes every byte that a repeated string of `window` bytes covers from each row's ``text``.

    A string is repeated if it also starts anywhere else in the corpus, the same text
    included; matches never cross texts and are judged on the input, not on what is left.
    Returns ``row`` (the input columns as a struct, so that none can clash), n_bytes,
    n_removed, n_spans (maximal removed runs) and kept (the bytes left, as binary).

    Null, empty and short texts lose nothing; a null one counts as empty. Repeated rows
    of at least a window lose everything, since each has a copy. No rows give none.
    """
    spans = repeated_spans(docs, bytes_of, window, GRAM, lambda phrases, twice: repeats(phrases, twice, window))
    marked = with_spans(docs, spans)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, end in slices(whole["text"]):
                batch = whole.slice(start, end - start)
                data, first = utf8(batch["text"])
                gone, runs, kept = [], [], []
                for i, (copies, spans) in enumerate(zip(batch["copies"].to_pylist(), batch["spans"])):
                    out = removed(int(first[i + 1] - first[i]), window, copies, spans)
                    gone.append(int(out.sum()))
                    runs.append(len(runs_of(out)[0]))
                    kept.append(data[first[i] : first[i + 1]][~out].tobytes())
                counts = [pa.array(c, pa.int64()) for c in (np.diff(first), gone, runs)]
                yield pa.RecordBatch.from_arrays([batch["row"], *counts, pa.array(kept, pa.binary())], names=["row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = marked.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return marked.select("row", "text", "copies", "spans").mapInArrow(tidy(rewrite), schema)


def as_text(kept: Column) -> Column:
    """What is left as text, without the remains of characters that were cut in two."""

    @F.pandas_udf("string")
    def decoded(data: pd.Series) -> pd.Series:
        return data.map(lambda d: d.decode(errors="ignore"), na_action="ignore")

    return decoded(kept)
