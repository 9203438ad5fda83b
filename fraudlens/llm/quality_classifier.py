"""Text quality by compression: which dictionary makes a text smaller?

Two zstandard dictionaries are built from labelled text, one from good and one from bad documents.
A text is compressed with both; the difference of the compressed sizes, divided by the text's
length, says which kind of text it resembles. A logistic curve fitted on labelled texts that did not
go into the dictionaries turns that difference into a probability.

Texts are compressed in short pieces, so that the dictionary, not the text's own beginning, decides
throughout a long document. Every byte of every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.labelled import sample_per_label

#: Labelled texts per class that training may use, and the characters of each.
TRAIN_TEXTS, TRAIN_CHARS = 1_500, 8_000
DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 2_048


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries, and the logistic curve over the size difference per byte."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


@cache
def _compressors(good: bytes, bad: bytes):
    import zstandard

    made = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return made


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """(bytes with the bad dictionary - bytes with the good one) / length; above 0 for good text, 0 if empty."""
    with_good, with_bad = _compressors(good, bad)
    saved = 0
    for start in range(0, len(text), PIECE_BYTES):
        piece = text[start : start + PIECE_BYTES]
        saved += len(with_bad.compress(piece)) - len(with_good.compress(piece))
    return saved / max(1, len(text))


def fit_logistic(values: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton steps with a small ridge on the standardised value."""
    mean, spread = values.mean(), values.std() or 1.0
    x = np.stack([(values - mean) / spread, np.ones_like(values)], axis=1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - labels) + 0.1 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return w[0] / spread, w[1] - w[0] * mean / spread


def fit_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAIN_TEXTS) -> CompressionModel | float:
    """Fit on the ``docs`` that ``labels`` (``doc_id``, ``quality``) covers; a constant score if one class is missing or tiny."""
    import zstandard

    rows = [(r["label"], r["text"].encode()) for r in sample_per_label(docs, labels, "quality", texts, TRAIN_CHARS)]
    classes = [[t for label, t in rows if label == kind] for kind in (0, 1)]
    if min(map(len, classes)) < 4:
        return (len(classes[1]) + 1) / (len(rows) + 2)
    dictionaries = []
    for own in classes:
        pieces = [t[s : s + PIECE_BYTES] for t in own[::2] for s in range(0, len(t), PIECE_BYTES)]
        try:
            dictionaries.append(zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes())
        except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
            dictionaries.append(b"".join(pieces)[-DICTIONARY_BYTES:])
    bad, good = dictionaries
    rest = [(size_difference(t, good, bad), kind) for kind in (0, 1) for t in classes[kind][1::2]]
    values, labels = np.array(rest).T
    return CompressionModel(good, bad, *fit_logistic(values, labels))


def _score(batches: Iterator[pa.RecordBatch], model: CompressionModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        values = np.array([size_difference(t.as_py(), model.good, model.bad) for t in texts])
        scores = 1 / (1 + np.exp(-np.clip(model.slope * values + model.intercept, -30, 30)))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores, pa.float64())})


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``: the probability that the text is good.

    ``labels`` holds ``doc_id, quality`` (1 good, 0 bad, null ignored). Without enough rows of
    both classes every text gets the share of good ones. Null and empty texts get the score of a text
    that neither dictionary favours. Repeated rows each get a row; other columns are ignored.
    """
    model = fit_quality(docs, labels)
    if isinstance(model, float):
        scored = docs.select("doc_id", F.lit(model).alias("score"))
    else:
        shared = docs.sparkSession.sparkContext.broadcast(model)
        schema = docs.select("doc_id").schema.add("score", "double")
        scored = docs.select("doc_id", "text").mapInArrow(lambda batches: _score(batches, shared.value), schema)
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
