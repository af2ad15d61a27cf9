"""Removal of word passages that recur, found by Aho-Corasick automata.

Phrases that may recur are dealt to shards. A shard confirms which windows of words do
recur, compiles the first and last of every run of them into an automaton and streams all
of its phrases through it, which locates every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlens.llm.passages import hashed_words_of, removed, repeated_spans, runs_of, with_spans
from cohortlens.llm.tokens import run_hashes, slices, tidy, words_of

#: Words of the runs that anchor a window.
GRAM = 6


def locate(phrases: list[bytes], twice: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bounds of all windows that recur, given phrases as hashed words."""
    lengths = np.array([len(p) // 8 for p in phrases], dtype=np.int64)
    first = np.cumsum(lengths) - lengths
    words = np.frombuffer(b"".join(phrases), dtype=np.uint64)
    phrase = np.repeat(np.arange(len(phrases)), lengths)
    start = np.arange(len(words))
    start = start[start + window <= (first + lengths)[phrase]]
    hashes = run_hashes(words, start, start + window)
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    recurs = np.zeros(len(words) + 1, dtype=bool)
    recurs[start] = (counts[which] > 1) | twice[phrase[start]]
    begin, end = runs_of(recurs[:-1])  # windows of two phrases never touch: a phrase's last ones don't fit

    _, letters = np.unique(words, return_inverse=True)
    letters = (letters + 1).tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for at in np.unique(np.concatenate([begin, end - 1])).tolist():
        automaton.add_word(tuple(letters[at : at + window]), 1)
    if not len(automaton):
        return (np.zeros(0, dtype=np.int64),) * 3
    automaton.make_automaton()
    found = np.array([at + end for at, n in zip(first.tolist(), lengths.tolist()) for end, _ in automaton.iter(tuple(letters[at : at + n]))])
    found += phrase[found] + 1  # a free place after each phrase keeps what is covered in two of them apart
    covered = np.bincount(found - window, minlength=len(words) + len(phrases) + 1) - np.bincount(found, minlength=len(words) + len(phrases) + 1)
    begin, end = runs_of(np.cumsum(covered) > 0)
    which = np.searchsorted(first + np.arange(len(phrases)), begin, side="right") - 1
    return which, begin - which - first[which], end - which - first[which]


def remove_recurring(docs: DataFrame, window: int = 35) -> DataFrame:
    """Removes every word that a recurring window of words covers from each row's ``text``.

    A window recurs if its words, taken as they are, also start anywhere else in the
    corpus, the same text included. Windows are judged on the input, not on what is left.
    Returns ``row`` (the input columns as a struct, so that none can clash), n_words,
    n_removed and kept (the words left, joined by one space).

    Null, empty and short texts lose nothing; a null one keeps an empty text. Repeated
    rows of at least a window lose everything, since each has a copy. No rows give none.
    """
    spans = repeated_spans(docs, hashed_words_of, window, GRAM, lambda phrases, twice: locate(phrases, twice, window))
    marked = with_spans(docs, spans)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start, end in slices(whole["text"]):
                batch = whole.slice(start, end - start)
                words = words_of(pc.binary_join_element_wise(batch["text"].fill_null(""), " ", ""))  # so that a space follows every word
                counts = np.diff(words.first)
                flags = [removed(int(n), window, copies, spans) for n, copies, spans in zip(counts, batch["copies"].to_pylist(), batch["spans"])]
                out = np.concatenate(flags)
                data, edges = words.data.copy(), np.zeros(len(words.data) + 1, dtype=np.int8)
                data[words.end] = 0x20
                edges[words.start[~out]] += 1
                edges[words.end[~out] + 1] -= 1
                left = np.cumsum(edges[:-1], dtype=np.int8) > 0
                ends = np.concatenate([[0], np.cumsum(left)])[words.offsets].tolist()
                joined, gone = data[left].tobytes(), [int(f.sum()) for f in flags]
                kept = [joined[a : max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])]
                columns = [batch["row"], pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "n_removed", "kept"])

    schema = marked.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return marked.select("row", "text", "copies", "spans").mapInArrow(tidy(rewrite), schema)
