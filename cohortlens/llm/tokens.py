"""Words of many texts at once, and hashes of words and word runs, in numpy."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: All ASCII but letters and digits: what separates words where punctuation doesn't count.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


@functools.lru_cache(maxsize=2)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base modulo 2**64: those of 0 to 65535, and of 0, 65536 and so on up to 2**31."""
    low = np.full(1 << 16, base, dtype=np.uint64)
    high = np.full(1 << 15, pow(base, 1 << 16, 2**64), dtype=np.uint64)
    low[0] = high[0] = 1
    return np.cumprod(low), np.cumprod(high)


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair of bounds; equal runs have equal hashes."""
    low, high = _powers(_BASE)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    for at in range(0, len(values), len(low)):
        part = values[at : at + len(low)]
        np.multiply(part, low[: len(part)] * high[at >> 16], out=sums[at + 1 : at + 1 + len(part)])
    np.cumsum(sums, out=sums)
    low, high = _powers(pow(_BASE, -1, 2**64))
    return mixed((sums[end] - sums[start]) * low[start & 0xFFFF] * high[start >> 16])


def give_back() -> None:
    """Returns the free memory of this Python worker to the system; an idle worker would keep it from later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def tidy(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The same step over the batches of a task, which gives free memory back in the end."""

    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        give_back()

    return run


class Words(NamedTuple):
    """Words of a batch of texts: `first[i]:first[i + 1]` are those of text i."""

    data: np.ndarray  # the bytes of all texts
    offsets: np.ndarray  # where each text begins in them, and the end
    start: np.ndarray  # of each word
    end: np.ndarray
    first: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each, null being empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, between: np.ndarray = WHITE) -> Words:
    """Finds the words: runs of bytes that don't separate words, within each text."""
    data, offsets = utf8(texts)
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; fold_case takes A-Z as a-z."""
    return run_hashes((_FOLDED if fold_case else _VALUES)[words.data], words.start, words.end)


def slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about `most_bytes` together; a longer text comes alone."""
    _, offsets = utf8(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
        yield start, end
        start = end
