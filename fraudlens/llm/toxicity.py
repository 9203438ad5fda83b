"""Toxicity by character n-grams: a linear classifier over naive Bayes log-count ratios.

A text's features are the hashed byte n-grams that occur in it at all, so a few insults count the
same in a short post and in a long document. Each feature is scaled by its naive Bayes ratio, the log
of how much more often toxic than clean texts hold it; a logistic regression over the scaled features
is trained in numpy on a bounded sample of labelled texts. Only n-grams whose ratio is well above
chance are kept, which keeps the weight table sparse and a scan over a whole text cheap. A long text
has n-grams in almost every hash bucket, so a second hash tells the kept ones from others in their bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.labelled import sample_per_label
from fraudlens.llm.text import lower_bytes, text_blocks

#: Labelled texts per class that training may use, and the characters of each.
TRAIN_TEXTS, TRAIN_CHARS = 2_000, 20_000
GRAMS = (4, 5, 6, 8)
BUCKETS = 1 << 20
#: Standard deviations above chance that a kept n-gram's share in one class must lie.
LEAST_EVIDENCE = 4.0


@dataclass(frozen=True)
class NgramModel:
    """Weight (mostly 0) and second hash (0 without an n-gram) per bucket, and the intercept."""

    weights: np.ndarray
    checks: np.ndarray
    intercept: float


def _hashes(data: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes that start at each position; its first 20 bits are the bucket."""
    value = np.full(max(0, len(data) - n + 1), n, np.uint64)
    for k in range(n):
        value = value * np.uint64(0x100000001B3) + data[k : k + len(value)]
    return (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _check(hashes: np.ndarray) -> np.ndarray:
    """The second hash, never 0."""
    return (hashes >> np.uint64(12)).astype(np.uint32) | np.uint32(1)


def text_features(data: np.ndarray, offsets: np.ndarray, checks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of the distinct n-grams within each text, of those in ``checks`` only."""
    data, found = lower_bytes(data), []
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    kept = None if checks is None else checks != 0
    for n in GRAMS:
        hashes = _hashes(data, n)
        buckets = _bucket(hashes)
        inside = text_of[: len(buckets)] == text_of[n - 1 :] if len(buckets) else np.zeros(0, bool)
        chosen = np.flatnonzero(inside & kept[buckets] if kept is not None else inside)
        if checks is not None:
            chosen = chosen[checks[buckets[chosen]] == _check(hashes[chosen])]
        found.append(text_of[chosen] * BUCKETS + buckets[chosen])
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def _telling_grams(texts: list[np.ndarray], weights: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """The second hash of the n-gram in each ``kept`` bucket whose texts' ``weights`` add up to most, above or below 0."""
    grams, sums = np.zeros(0, np.uint64), np.zeros(0)
    for start in range(0, len(texts), 256):
        found = [grams]
        for data in texts[start : start + 256]:
            hashes = np.concatenate([_hashes(lower_bytes(data), n) for n in GRAMS])
            hashes = hashes[kept[_bucket(hashes)]]
            found.append(np.unique((_bucket(hashes).astype(np.uint64) << np.uint64(32)) | _check(hashes)))
        added = np.repeat(weights[start : start + 256], [len(own) for own in found[1:]])
        grams, place = np.unique(np.concatenate(found), return_inverse=True)
        sums = np.bincount(place, np.concatenate([sums, added]), len(grams))
    checks = np.zeros(len(kept), np.uint32)
    order = np.argsort(np.abs(sums), kind="stable")  # the last one written to a bucket stays
    checks[(grams[order] >> np.uint64(32)).astype(np.int64)] = grams[order].astype(np.uint32)
    return checks


def toxic_share(labels: DataFrame) -> float:
    """Share of toxic ones among all labels."""
    return labels.where(F.col("toxic").isNotNull()).agg(F.avg("toxic")).first()[0]


def fit_toxicity(docs: DataFrame, labelled: DataFrame, texts: int = TRAIN_TEXTS, steps: int = 150) -> NgramModel | float:
    """Fit on the ``docs`` that ``labelled`` (``doc_id``, ``toxic``) covers; a constant score if one class is missing or tiny."""
    rows = sample_per_label(docs, labelled, "toxic", texts, TRAIN_CHARS)
    labels = np.array([float(r["label"]) for r in rows])
    if min((labels == 1).sum(), (labels == 0).sum()) < 4:
        return float((labels.sum() + 0.5) / (len(labels) + 2))
    held = np.zeros((2, BUCKETS))
    texts_as_bytes = [np.frombuffer(r["text"].encode(), np.uint8) for r in rows]
    del rows
    for data, label in zip(texts_as_bytes, labels):
        held[int(label), text_features(data, np.array([0, len(data)]))[1]] += 1
    totals = np.array([(labels == 0).sum(), (labels == 1).sum()])
    share = (held + 0.5) / (totals[:, None] + 1)
    ratio = np.log(share[1] / share[0])
    pooled = (held.sum(axis=0) + 1) / (totals.sum() + 2)
    evidence = np.abs(held[1] / totals[1] - held[0] / totals[0]) / np.sqrt(pooled * (1 - pooled) * (1 / totals).sum())
    kept = evidence >= LEAST_EVIDENCE
    del held, share, pooled, evidence  # a number for each bucket
    checks = _telling_grams(texts_as_bytes, np.where(labels == 1, 1 / totals[1], -1 / totals[0]), kept)
    names, place = np.flatnonzero(kept), (np.cumsum(kept) - 1).astype(np.int32)
    # (text, place of its n-gram) for some texts at a time, so that no step needs room for all of them.
    parts = []
    for start in range(0, len(texts_as_bytes), 256):
        own = [place[text_features(data, np.array([0, len(data)]), checks)[1]] for data in texts_as_bytes[start : start + 256]]
        parts.append((np.repeat(np.arange(start, start + len(own), dtype=np.int32), list(map(len, own))), np.concatenate(own)))
    scale, weights, intercept = ratio[names], np.zeros(len(names)), 0.0
    m, v = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, steps + 1):  # full-batch Adam
        scaled = scale * weights
        margin = sum(np.bincount(text, scaled[column], len(labels)) for text, column in parts) + intercept
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        shared = sum(np.bincount(column, error[text], len(names)) for text, column in parts)
        gradient = np.append(scale * shared + 1e-4 * weights, error.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    # The sample holds as many toxic as clean texts where it can; the corpus doesn't.
    share = toxic_share(labelled)
    intercept += np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    table = np.zeros(BUCKETS, np.float32)
    table[names] = weights * scale
    return NgramModel(table, checks, float(intercept))


def score_texts(data: np.ndarray, offsets: np.ndarray, model: NgramModel) -> np.ndarray:
    """Probability of being toxic for each text of a block."""
    text, bucket = text_features(data, offsets, model.checks)
    margin = np.bincount(text, model.weights[bucket], len(offsets) - 1) + model.intercept
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, learned from those that ``labels`` covers.

    ``labels`` holds ``doc_id, toxic`` (1 toxic, 0 clean, null ignored). Without enough rows of
    both classes every text gets the share of toxic ones; for the result see :func:`predict_toxicity`.
    """
    return predict_toxicity(docs, fit_toxicity(docs, labels))


def predict_toxicity(docs: DataFrame, model: NgramModel | float) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``: the probability that the text is toxic.

    A number as ``model`` is every text's score. Null and empty texts have no n-grams and
    get the intercept's score, that of clean text. Repeated rows each get a row; other columns are ignored.
    """
    if isinstance(model, float):
        scored = docs.select("doc_id", F.lit(model).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_blocks(batches):
                scores = score_texts(data, offsets, shared.value)
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": pa.array(scores, pa.float64())})

        schema = docs.select("doc_id").schema.add("score", "double")
        scored = docs.select("doc_id", "text").mapInArrow(score, schema)
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
