"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

A text's features are which hashed words and beginnings of words it holds, and which of
them more than once, so that the inflected forms of a word share their weight. One weight
vector, shared by all grades, gives its position on a line; ordered thresholds cut the line
into grades: P(grade >= g) = sigmoid(w.x - t_g). The expected severity is the sum of these
probabilities. Only features that more toxic texts hold than chance explains get weight, so
that the many other words of a long clean text add up to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored
from cohortlens.llm.tokens import NOT_ALNUM, slices, word_hashes, words_of


#: Leading bytes of a word that are features too; the last takes in the whole word.
STEMS = (4, 6, 1 << 40)
#: The low bits of a feature: whether the text holds it more than once, and which of the stems it is.
_AGAIN, _KIND = np.uint64(1), np.uint64(6)


class Model(NamedTuple):
    features: np.ndarray  # the telling ones, ascending
    weights: np.ndarray  # one for each
    thresholds: np.ndarray  # ascending; the g-th parts grades below g + 1 from the rest


def _features(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The features of some texts, or those `among` the given ones, and the index of the text of each, ascending."""
    words = words_of(texts, NOT_ALNUM)
    which = [np.flatnonzero(words.end - words.start >= size) for size in STEMS[:-1]] + [np.arange(len(words.start))]
    start = words.start[np.concatenate(which)]
    end = np.concatenate([np.minimum(words.end[w], words.start[w] + size) for w, size in zip(which, STEMS)])
    kind = np.repeat(np.arange(len(STEMS), dtype=np.uint64), [len(w) for w in which])
    feature = word_hashes(words._replace(start=start, end=end), fold_case=True) & ~(_KIND | _AGAIN) | kind << _AGAIN
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))[np.concatenate(which)]
    if among is not None:
        bases = np.unique(among & ~_AGAIN)
        likely = np.zeros(1 << 16, dtype=bool)
        likely[bases >> np.uint64(48)] = True
        near = np.flatnonzero(likely[feature >> np.uint64(48)])
        near = near[np.isin(feature[near], bases)]
        feature, text = feature[near], text[near]
    order = np.lexsort((feature, text))
    feature, text = feature[order], text[order]
    first = np.ones(len(feature), dtype=bool)
    first[1:] = (feature[1:] != feature[:-1]) | (text[1:] != text[:-1])
    second = np.zeros(len(feature), dtype=bool)
    second[1:] = first[:-1] & ~first[1:]
    held = first | second
    feature, text = np.where(second, feature | _AGAIN, feature)[held], text[held]
    if among is not None:
        known = np.isin(feature, among)
        feature, text = feature[known], text[known]
    return feature, text


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(text: np.ndarray, feature: np.ndarray, grade: np.ndarray, weight: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for graded texts, by accelerated proximal gradient descent.

    The k-th of the pairs (text, feature) says that a text has a feature, both counted from 0.
    The loss is the log loss of every question "grade g or above?", summed over texts, each
    counted `weight` times, and `penalty` for each unit of a feature's weight.
    """
    total, grades, size = weight.sum(), int(grade.max(initial=0)), int(feature.max(initial=-1)) + 1
    above = (grade[:, None] > np.arange(grades)[None, :]).astype(float)
    share = np.clip(weight @ above / total, 1e-6, 1 - 1e-6) if len(grade) else np.zeros(0)
    thresholds = -np.log(share / (1 - share))
    weights = np.zeros(size)
    if not size or not grades:
        return weights, thresholds

    score = lambda w: np.bincount(text, w[feature], minlength=len(grade))
    probe = np.ones(size)
    for _ in range(20):  # largest eigenvalue of X'X, by the power method
        probe = np.bincount(feature, (weight * score(probe))[text], minlength=size)
        spread = np.linalg.norm(probe)
        probe /= spread
    step, threshold_step = 2 / (grades * spread), 2 / total  # half of what either could take alone
    ahead, momentum, last_weights, last_thresholds = weights, 1.0, weights, thresholds
    ahead_thresholds = thresholds
    for _ in range(steps):
        error = weight[:, None] * (_sigmoid(score(ahead)[:, None] - ahead_thresholds[None, :]) - above)
        weights = ahead - step * np.bincount(feature, error.sum(axis=1)[text], minlength=size)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        thresholds = np.maximum.accumulate(ahead_thresholds + threshold_step * error.sum(axis=0))
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / following
        ahead, ahead_thresholds = weights + push * (weights - last_weights), thresholds + push * (thresholds - last_thresholds)
        last_weights, last_thresholds, momentum = weights, thresholds, following
    return weights, thresholds


def telling(features: DataFrame, texts: int, toxic: int) -> DataFrame:
    """Which of the features (feature, held, yes) more toxic texts have than chance explains.

    `held` texts have a feature, `yes` of them toxic: three texts and four standard deviations
    more than `held` lets expect, however rare the feature is.
    """
    share = toxic / max(texts, 1)
    expected = F.col("held") * share + 3 + 4 * F.sqrt(F.col("held") * share * (1 - share))
    return features.where(F.col("yes") > expected).select("feature")


def graded(text: np.ndarray, kind: np.ndarray, toxic: np.ndarray, steps: tuple[int, ...]) -> np.ndarray:
    """Severity grades from yes-or-no labels: 0 for clean, else 1 and one more for each of
    `steps` that the text's number of telling features, of the kind it has most of, reaches."""
    hits = np.max([np.bincount(text[kind == k], minlength=len(toxic)) for k in range(len(STEMS))], axis=0)
    return (toxic * (1 + sum((hits >= s).astype(int) for s in steps))).astype(int)


def learn(rows: list[tuple[int, np.ndarray]], shares: tuple[float, float], steps: tuple[int, ...], penalty: float, iterations: int) -> Model:
    """A model from texts as (toxic, telling features); `shares` says which part of all clean and toxic ones they are."""
    toxic = np.array([t for t, _ in rows], dtype=int)
    text = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    features, feature = np.unique(np.concatenate([*(f for _, f in rows), np.zeros(0, np.uint64)]), return_inverse=True)
    grade = graded(text, (features[feature] & _KIND) >> _AGAIN, toxic, steps)
    weight = np.where(toxic > 0, 1.0, shares[1] / shares[0])
    return Model(features, *fit(text, feature, grade, weight, penalty, iterations))


def train(
    docs: DataFrame, labels: DataFrame, most_labels: int = 8000, steps: tuple[int, ...] = (3, 6), penalty: float = 0.1, iterations: int = 1000
) -> Model:
    """A model from texts (doc_id, text) and labels (doc_id, toxic), toxic being 0 or 1.

    Learns from the whole texts of at most `most_labels` labels, half of them toxic if there
    are as many, chosen by the hash of their id; clean texts count as often as they are more
    frequent among all labels. Copies of a text count once. Labels that are null or have no
    text are left out; without any, every text scores 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    fair = most_labels // 2
    most = [max(fair, most_labels - counts.get(1 - t, 0)) for t in (0, 1)]
    few = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id")).limit(most[t]) for t in (0, 1)]
    shares = tuple(min(1.0, most[t] / counts.get(t, 1)) for t in (0, 1))
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(few[0].union(few[1])), "doc_id")  # at most most_labels rows

    @F.pandas_udf("array<long>")
    def held(texts: pd.Series) -> pd.Series:
        whole, out = pa.array(texts, pa.string()), []
        for start, end in slices(whole):
            feature, text = _features(whole.slice(start, end - start))
            out += np.split(feature.view(np.int64), np.searchsorted(text, np.arange(1, end - start)))
        return pd.Series(out, dtype=object)

    # Whole texts have many features; all but the telling ones stay in Spark.
    texts = stored(sample.select("toxic", held("text").alias("features")).distinct(), "labelled-features")
    n = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    each = texts.select("toxic", F.explode("features").alias("feature"))
    found = telling(each.groupBy("feature").agg(F.count("*").alias("held"), F.sum("toxic").alias("yes")), *n)
    among = np.sort(np.array([r[0] for r in found.collect()], dtype=np.int64))

    @F.pandas_udf("array<long>")
    def kept(features: pd.Series) -> pd.Series:
        return pd.Series([f[np.isin(f, among)] for f in features], dtype=object)

    few = texts.select("toxic", kept("features").alias("features"))
    rows = sorted((r.toxic, r.features) for r in few.toLocalIterator())
    return learn([(t, np.array(f, dtype=np.int64).view(np.uint64)) for t, f in rows], shares, steps, penalty, iterations)


def score(docs: DataFrame, model: Model, reject_at: float = 0.3) -> DataFrame:
    """The severity of each row's ``text``.

    Returns ``row`` (the input columns as a struct, so that none can clash),
    ``severity`` (expected grade), ``grade`` (the highest that is more likely than
    not reached) and ``toxic`` (whether grade 1 or above has at least the probability
    `reject_at`). Null and empty texts hold no words, hence score as the model's
    bias alone; repeated rows score the same; texts are judged whole, however long. No rows
    give no rows.
    """

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            texts = pa.array(series, pa.string())
            place = np.zeros(len(texts))
            for start, end in slices(texts):
                feature, text = _features(texts.slice(start, end - start), model.features)
                place[start:end] = np.bincount(text, model.weights[np.searchsorted(model.features, feature)], minlength=end - start)
            p = _sigmoid(place[:, None] - model.thresholds[None, :])
            first = p[:, 0] if p.shape[1] else np.zeros(len(texts))
            yield pd.DataFrame({"severity": p.sum(axis=1), "grade": (p > 0.5).sum(axis=1).astype(np.int32), "toxic": first >= reject_at})

    return docs.select(F.struct("*").alias("row"), judged("text").alias("found")).select("row", "found.*")
