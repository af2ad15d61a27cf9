"""Phrases whose words occur together far more often than apart, for every language.

Every phrase that is frequent is found by sorting: each word position stands for the words
that follow it (a suffix), the suffixes are dealt to tasks by their leading words, and each
task sorts its pointers to them word by word, by multikey three-way quicksort. Pointers
equal in their first words end up in one partition, whose size is the count of that phrase;
partitions below the least count are given up. What can't be frequent doesn't travel: sieves
of bounded size tell most rare words, pairs and longer phrases before the suffixes are dealt
out. A suffix ends where its phrase turns rare, and each task deals out equal ones as one row.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.tokens import Words, mixed, slices, word_hashes, words_of

#: Most words of a phrase.
LONGEST = 5
#: Suffixes that one task sorts, or holds to merge equal ones.
SORTED = 500_000
#: A sieve has 2**CELLS bits, or up to 2**MOST_CELLS if more than 8 words would fall to each.
CELLS, MOST_CELLS = 24, 27
#: Cells whose counts travel in one row.
BLOCK = 1 << 12

#: Bytes that end a piece of text, and those between words.
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BETWEEN = ENDS | np.isin(np.arange(256), list(b" \t"))


def _cell(ids: np.ndarray, bits: int) -> np.ndarray:
    return (ids >> np.uint64(64 - bits)).astype(np.int64)


def _pairs(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    return mixed(one * np.uint64(0x9E3779B97F4A7C15) ^ two)


def _sieve(cells: DataFrame, bits: int) -> np.ndarray:
    """A bit for each value of a column of cells; at most 2**bits values."""
    found = np.zeros(1 << bits, dtype=bool)
    for batch in cells.distinct().toArrow().to_batches():
        found[batch[0].to_numpy()] = True
    return np.packbits(found)


def _bits(sieve: np.ndarray) -> int:
    return (8 * len(sieve)).bit_length() - 1


def _among(sieve: np.ndarray, ids: np.ndarray) -> np.ndarray:
    cell = _cell(ids, _bits(sieve))
    return (sieve[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)


def _words(texts: pa.Array, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, an id of each that depends on its language, the text of each, and whether
    the next word follows in the same piece. No id is 0."""
    words = words_of(texts, BETWEEN)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    names = langs.dictionary_encode()
    of_name = np.array([xxhash.xxh64_intdigest(n) for n in names.dictionary.to_pylist()] or [0], dtype=np.uint64)
    ids = mixed(word_hashes(words, fold_case=True) ^ of_name[names.indices.to_numpy()][text])
    piece = np.cumsum(ENDS[words.data])[words.start] if len(words.start) else words.start
    follows = np.zeros(len(ids), dtype=bool)
    follows[:-1] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
    return words, np.maximum(ids, np.uint64(1)), text, follows


def _sliced(whole: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The texts and languages of a few documents at a time."""
    for batch in whole:
        for start, end in slices(batch["text"], 4 << 20):
            part = batch.slice(start, end - start)
            yield part["text"], part["lang"]


def _each_slice(docs: DataFrame, schema: str, found: Callable[[pa.Array, pa.Array], dict]) -> DataFrame:
    """Runs a function over the texts and languages of a few documents at a time."""

    def batches(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _sliced(whole):
            yield pa.RecordBatch.from_pydict(found(texts, langs))

    return docs.mapInArrow(batches, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word (``id``) of each ``lang``."""

    def count(texts: pa.Array, langs: pa.Array) -> dict:
        _, ids, text, _ = _words(texts, langs)
        ids, at, n = np.unique(ids, return_index=True, return_counts=True)
        return {"id": ids.view(np.int64), "lang": langs.take(pa.array(text[at])), "n": n}

    return _each_slice(docs, "id long, lang string, n long", count).groupBy("id", "lang").agg(F.sum("n").alias("n"))


def pair_cells(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """How many pairs of words of a sieve fall in each ``cell`` of pairs."""

    def count(texts: pa.Array, langs: pa.Array) -> dict:
        _, ids, _, follows = _words(texts, langs)
        known = _among(words, ids)
        at = np.flatnonzero(follows[:-1] & known[:-1] & known[1:])
        cells, n = np.unique(_cell(_pairs(ids[at], ids[at + 1]), _bits(words)), return_counts=True)
        return {"cell": cells, "n": n}

    return _each_slice(docs, "cell long, n long", count).groupBy("cell").agg(F.sum("n").alias("n"))


def _runs(texts: pa.Array, langs: pa.Array, words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word ids, and whether each word and the next are a pair that passes both sieves;
    LONGEST words that pair with nothing follow."""
    _, ids, _, follows = _words(texts, langs)
    known = np.append(_among(words, ids), False)
    ids = np.append(ids, np.zeros(LONGEST, np.uint64))
    kept = np.zeros(len(ids), dtype=bool)
    at = np.flatnonzero(follows & known[:-1] & known[1:])
    kept[at] = _among(pairs, _pairs(ids[at], ids[at + 1]))
    return ids, kept


def longer_cells(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, least: int) -> DataFrame:
    """Each ``cell`` in which phrases of 3 to LONGEST words fall `least` times or more.

    Only phrases count whose words and pairs pass their sieves. A task counts up to `least`
    in a table of fixed size, however many phrases it meets.
    """
    small, bits = np.min_scalar_type(least), _bits(pairs)

    def count(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=small)
        for texts, langs in _sliced(whole):
            ids, kept = _runs(texts, langs, words, pairs)
            at = np.flatnonzero(kept)
            phrase = _pairs(ids[at], ids[at + 1])
            for i in range(2, LONGEST):
                alive = kept[at + i - 1]
                at = at[alive]
                phrase = _pairs(phrase[alive], ids[at + i])
                cells, n = np.unique(_cell(phrase, bits), return_counts=True)
                counts[cells] = np.minimum(counts[cells] + n, least)
        blocks = counts.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_pydict({"block": used, "counts": pa.array([blocks[b].tobytes() for b in used], pa.binary())})

    def add(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(group["counts"].to_pylist()), dtype=small).reshape(-1, BLOCK)
        return pa.table({"cell": key[0].as_py() * BLOCK + np.flatnonzero(counts.sum(axis=0, dtype=np.int64) >= least)})

    return docs.mapInArrow(count, "block long, counts binary").groupBy("block").applyInArrow(add, "cell long")


SUFFIX = [f"w{i}" for i in range(LONGEST)]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of some tables of rows, and how often each occurs in all."""
    rows, n = np.concatenate([r for r, _ in parts], axis=1), np.concatenate([n for _, n in parts])
    _, first, same = np.unique(functools.reduce(_pairs, rows), return_index=True, return_inverse=True)
    return rows[:, first], np.bincount(same, n, len(first)).astype(np.int64)


def suffixes(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, longer: np.ndarray, crowded: np.ndarray, tasks: int) -> DataFrame:
    """The words from every position on, up to where a sieve tells that their phrase is rare, and how often they occur.

    ``task`` follows from the first two words. If these are crowded, it follows from the
    first three, and ``least_words`` says that the phrase of two is counted elsewhere.
    """
    most = SORTED

    def cut(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, kept = _runs(texts, langs, words, pairs)
        at = np.flatnonzero(kept)
        rows = np.zeros((1 + LONGEST, len(at)), dtype=np.uint64)
        rows[0], rows[1], rows[2] = 2, ids[at], ids[at + 1]
        phrase, alive = _pairs(rows[1], rows[2]), np.ones(len(at), dtype=bool)
        busy = _among(crowded, phrase)
        for i in range(2, LONGEST):
            phrase = _pairs(phrase, ids[at + i])
            alive &= kept[at + i - 1] & _among(longer, phrase)
            rows[1 + i, alive] = ids[at + i][alive]
        apart = rows[:, busy & (rows[3] > 0)]
        apart[0] = 3
        rows[3:, busy] = 0
        return _merged([(r, np.ones(r.shape[1])) for r in (rows, apart)])

    def dealt(rows: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        pair = _pairs(rows[1], rows[2])
        task = np.where(rows[0] == 2, pair, _pairs(pair, rows[3])) % np.uint64(tasks)
        return pa.RecordBatch.from_pydict({"task": task.view(np.int64), "least_words": rows[0].view(np.int64), "n": n, **dict(zip(SUFFIX, rows[1:].view(np.int64)))})

    def deal(whole: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for texts, langs in _sliced(whole):
            held.append(cut(texts, langs))
            if sum(len(n) for _, n in held) > most:
                held = [_merged(held)]
                if len(held[0][1]) > most // 2:
                    yield dealt(*held.pop())
        if held:
            yield dealt(*_merged(held))

    columns = ", ".join(f"{c} long" for c in ("task", "least_words", "n", *SUFFIX))
    return docs.mapInArrow(deal, columns)


def frequent(suffix: np.ndarray, n: np.ndarray, least: int, least_words: int) -> Iterator[tuple[np.ndarray, int]]:
    """Phrases that at least `least` suffixes begin with, and how many; the i-th row of
    `suffix` has the i-th word of each, 0 after the last, and `n` how often each occurs."""
    pointers = np.arange(len(n))
    parts = [(0, len(n), 0)]
    while parts:
        start, end, depth = parts.pop()
        part = pointers[start:end]
        word = suffix[depth, part]
        pivot = word[len(word) // 2]
        lower, same, higher = part[word < pivot], part[word == pivot], part[word > pivot]
        pointers[start:end] = np.concatenate([lower, same, higher])
        middle, upper = start + len(lower), end - len(higher)
        for side, bounds in ((lower, (start, middle)), (higher, (upper, end))):
            if len(side) and n[side].sum() >= least:
                parts.append((*bounds, depth))
        count = int(n[same].sum())
        if pivot and count >= least:
            if depth + 1 >= least_words:
                yield suffix[: depth + 1, same[0]], count
            if depth + 1 < len(suffix):
                parts.append((middle, upper, depth + 1))


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """Every phrase (``words``, ids) of 2 to LONGEST words with its count ``a``, if at least `least`."""
    bits = min(MOST_CELLS, max(CELLS, ((words.agg(F.sum("n")).first()[0] or 0) // 8).bit_length()))
    sieve = _sieve(words.select(F.shiftrightunsigned("id", 64 - bits)), bits)
    cells = stored(pair_cells(docs, sieve).where(F.col("n") >= least), "pairs")
    pairs, crowded = _sieve(cells.select("cell"), bits), _sieve(cells.where(F.col("n") > SORTED).select("cell"), bits)
    merging = docs.coalesce(docs.sparkSession.sparkContext.defaultParallelism)  # a phrase travels once from each task
    longer = _sieve(longer_cells(merging, sieve, pairs, least), bits)
    tasks = 1 + (cells.agg(F.sum("n")).first()[0] or 0) // SORTED

    def sort(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        suffix = np.array([group[c].to_numpy() for c in SUFFIX]).view(np.uint64)
        found = list(frequent(suffix, group["n"].to_numpy(), least, key[1].as_py()))
        return pa.table({"words": pa.array([w.view(np.int64) for w, _ in found], pa.list_(pa.int64())), "a": pa.array([n for _, n in found], pa.int64())})

    return suffixes(merging, sieve, pairs, longer, crowded, tasks).groupBy("task", "least_words").applyInArrow(sort, "words array<long>, a long")


def _part(start: Column | int, length: Column) -> Column:
    return F.slice("words", start, length)


def spelled(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The text (``word``) of each of some word ids."""
    sieve = _sieve(ids.select(F.shiftrightunsigned("id", 64 - CELLS)), CELLS)

    def spell(texts: pa.Array, langs: pa.Array) -> dict:
        words, ids, _, _ = _words(texts, langs)
        known = np.flatnonzero(_among(sieve, ids))
        ids, first = np.unique(ids[known], return_index=True)
        at = known[first]
        return {"id": ids.view(np.int64), "word": pa.array([words.data[a:b].tobytes().lower().decode() for a, b in zip(words.start[at], words.end[at])], pa.string())}

    return _each_slice(docs, "id long, word string", spell).join(ids.distinct(), "id").groupBy("id").agg(F.min("word").alias("word"))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Takes (text, lang). Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and
    line ends; phrases have 2 to 5 words of one piece and occur `least` times or more. A
    phrase that never occurs but inside one longer phrase is left out. The score compares
    how often a phrase (``a``) occurs with what its two parts (``l`` and ``r``) would by
    chance among ``n`` words, times 1000, at the cut where that is least. Returns the first
    `top` of each language, ties by count, then by the phrase itself.

    Null texts are empty, a null language counts as ``und``; copies and overlaps all
    count. Texts of any length are counted whole. Without frequent phrases there are no rows.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    every = stored(word_counts(docs), "words")
    words = stored(every.where(F.col("n") >= least), "words")
    phrases = stored(phrase_counts(docs, words, least), "phrases")
    size = F.size("words")

    inside = phrases.where(size > 2).select(F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("words"), "a")
    longer = inside.groupBy("words").agg(F.max("a").alias("within"))
    free = phrases.join(longer, "words", "left").where("within is null or within < a").drop("within")

    parts = phrases.unionByName(words.select(F.array("id").alias("words"), F.col("n").alias("a")))
    cuts = free.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part(1, F.col("k")), "right": _part(F.col("k") + 1, size - F.col("k"))})
    of_part = lambda name, count: parts.select(F.col("words").alias(name), F.col("a").alias(count))
    counted = cuts.join(of_part("left", "l"), "left").join(of_part("right", "r"), "right")
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    language = words.select(F.col("id").alias("head"), "lang").join(totals, "lang")
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    exact = F.call_function("div", whole("a") * F.lit(1000) * whole("n"), whole("l") * whole("r"))
    scored = counted.withColumn("head", F.col("words")[0]).join(language, "head").withColumn("score", exact)
    best = scored.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ranked = best.select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.rank().over(by_score))
    leading = stored(ranked.where(F.col("rank") <= top), "phrases")  # with all that tie with the last

    each = leading.select("words", F.posexplode("words").alias("pos", "id"))
    names = each.join(spelled(docs, each.select("id")), "id").groupBy("words").agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("spelled"))
    phrase = F.array_join(F.col("spelled.word"), " ").alias("phrase")
    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    named = leading.drop("rank").join(names.select("words", phrase), "words").withColumn("rank", F.row_number().over(in_order))
    return named.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
