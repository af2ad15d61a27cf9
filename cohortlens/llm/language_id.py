"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte 3- and 4-grams; a softmax over
a linear map of that average gives the languages. Both are trained together by
stochastic gradient descent on a bounded sample of labelled texts. As all is linear
up to the softmax, each subword's share of every language's score is one row of a
small table, which is what scoring a corpus uses.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import NOT_ALNUM, slices, utf8

BUCKETS = 1 << 14
UNDETERMINED = "und"

#: Digits, punctuation and white space become spaces, A-Z become a-z.
_LETTERS = np.array([32 if NOT_ALNUM[b] or chr(b).isdigit() and b < 128 else b | 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint32)


def subwords(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte, as if spaces followed."""
    letters = np.full(len(data) + size, 32, dtype=np.uint32)
    letters[: len(data)] = _LETTERS[data]
    gram = letters[: len(data)].copy()
    for i in range(1, size):
        gram |= letters[i : i + len(data)] << np.uint32(8 * i)
    return ((gram * np.uint32(2654435761) + np.uint32(size * 40503)) * np.uint32(2246822519)) >> np.uint32(18)


#: Follows each text, so that no n-gram reaches into the next one.
_AFTER = "   "


class Model(NamedTuple):
    """Scores per subword and language, and the calibration."""

    languages: list[str]
    table: np.ndarray  # (buckets, languages), in sharpened units
    bias: np.ndarray
    accept_at: float


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return np.unique(np.concatenate([subwords(data, 3), subwords(data, 4)]), return_counts=True)


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int, epochs: int, rate: float, most_errors: float, seed: int = 0) -> Model:
    """Trains on four fifths of (language, buckets, counts) and calibrates on the rest.

    Calibration picks the softmax temperature of least log loss, then the lowest
    score above which at most `most_errors` of the held-back texts are wrong.
    """
    languages = sorted({r[0] for r in rows})
    rng = np.random.default_rng(seed)
    label = {name: i for i, name in enumerate(languages)}
    data = [(label[name], b, (c / c.sum()).astype(np.float32)) for name, b, c in rows if len(b)]
    rng.shuffle(data)
    held, train = (data[::5], [r for i, r in enumerate(data) if i % 5]) if len(data) >= 20 else (data, data)
    embed = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(train)):
            y, buckets, share = train[i]
            mean = share @ embed[buckets]
            z = mean @ weights + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y] -= 1
            back = weights @ p
            weights -= step * np.outer(mean, p)
            bias -= step * 0.1 * p
            embed[buckets] -= np.outer(step * len(buckets) ** 0.5 * share, back)
    table = embed @ weights
    z = np.array([share @ table[b] + bias for _, b, share in held]).reshape(len(held), len(languages))
    y = np.array([r[0] for r in held], dtype=int)

    def softmax(sharpness: float) -> np.ndarray:
        e = np.exp(sharpness * (z - z.max(axis=1, keepdims=True)))
        return e / e.sum(axis=1, keepdims=True)

    loss = lambda s: -np.log(softmax(s)[np.arange(len(y)), y] + 1e-12).mean()
    sharpness = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss) if len(y) else 1.0
    p = softmax(sharpness)
    order = np.argsort(-p.max(axis=1))
    wrong = np.cumsum(p.argmax(axis=1)[order] != y[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(wrong <= most_errors)
    accept_at = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return Model(languages, table * np.float32(sharpness), bias * np.float32(sharpness), accept_at)


def train(
    labelled: DataFrame, per_language: int = 400, dimensions: int = 16, epochs: int = 12, rate: float = 0.5, most_errors: float = 0.01
) -> Model | None:
    """A model from (text, lang) rows; None without a labelled text.

    Learns from a sample of at most `per_language` whole texts of each language,
    chosen by their hash; copies of a text count once, and rows that lack a text or
    language are left out.
    """
    known = labelled.where("text is not null and lang is not null").select("lang", F.xxhash64("text").alias("name"), "text")
    names = known.select("lang", "name").distinct()
    counts = names.groupBy("lang").count()
    spread = F.shiftrightunsigned("name", 11) * F.lit(2.0**-53)
    near = names.join(F.broadcast(counts), "lang").where(spread < F.lit(1.5 * per_language) / F.col("count") + F.lit(1e-9))
    by_hash = Window.partitionBy("lang").orderBy("name")
    chosen = near.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language).select("lang", "name")
    sample = known.join(F.broadcast(chosen), ["lang", "name"]).groupBy("lang", "name").agg(F.first("text").alias("text"))

    @F.pandas_udf("buckets binary, counts binary")
    def packed(texts: pd.Series) -> pd.DataFrame:
        found = [features(t) for t in texts]
        return pd.DataFrame({"buckets": [b.astype(np.uint32).tobytes() for b, _ in found], "counts": [c.astype(np.uint32).tobytes() for _, c in found]})

    rows = sample.select("lang", packed("text").alias("f")).select("lang", "f.*").collect()
    unpack = lambda data: np.frombuffer(data, dtype=np.uint32)
    rows = [(r.lang, unpack(r.buckets).astype(np.int64), unpack(r.counts)) for r in sorted(rows)]
    return fit(rows, dimensions, epochs, rate, most_errors) if rows else None


def score_texts(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The most probable language's index and its probability, for each text."""
    best, sure = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
    texts = pc.binary_join_element_wise(texts.fill_null(""), _AFTER, "")
    for start, end in slices(texts, 1 << 20):
        data, offsets = utf8(texts.slice(start, end - start))
        grams = [model.table[subwords(data, size)] for size in (3, 4)]
        bounds = np.stack([offsets[:-1], offsets[1:] - len(_AFTER)], axis=1)
        lengths = np.diff(bounds)
        total = np.add.reduceat(grams[0] + grams[1], bounds.ravel(), axis=0, dtype=np.float64)[::2]
        z = np.where(lengths > 0, total, 0) / np.maximum(2 * lengths, 1) + model.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        best[start:end], sure[start:end] = e.argmax(axis=1), 1 / e.sum(axis=1)
    return best, sure


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """The language of each row's ``text``.

    Returns ``row`` (the input columns as a struct, so that none can clash),
    ``language``, ``score`` (its calibrated probability) and ``accepted`` (false if
    the score is below the model's point of rejection). A text that is null or has
    no letter is `und` with score 0 and not accepted, as is every text if there is
    no model. Repeated rows get the same answer each.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    nothing = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return rows.select("row", nothing.alias("found")).select("row", "found.*")

    @F.pandas_udf("language string, score double, accepted boolean")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            best, sure = score_texts(pa.array(texts, pa.string()), model)
            yield pd.DataFrame({"language": names[best], "score": np.clip(sure, 0, 1), "accepted": sure >= model.accept_at})

    judged = rows.select("row", "readable", found("text").alias("found"))
    return judged.select("row", F.when(F.col("readable"), F.col("found")).otherwise(nothing).alias("found")).select("row", "found.*")
