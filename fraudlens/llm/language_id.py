"""Language identification with a small byte-level convolutional network.

The network looks at fixed-length windows of bytes. Filters of several widths slide over a window,
each keeps its strongest response (max pooling), and a softmax over those gives the language. It is
trained in numpy on windows of labelled texts. A document is cut into windows from its first to its
last byte; the mean of their probabilities, weighted by length, decides.

A filter over one-hot bytes is a sum of table rows. To predict, neighbouring bytes are looked up in pairs.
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

#: Labelled texts per language that training may use, and the characters of each.
TRAIN_TEXTS, TRAIN_CHARS = 400, 2_000
WINDOW = 128
WIDTHS = (2, 4)
FILTERS = 16
#: Byte values, and the one that fills up windows, as it never stands in UTF-8 text.
SYMBOLS, FILLER = 256, 255
UNDETERMINED = "und"


@dataclass(frozen=True)
class ByteNetwork:
    """One table of filter weights per width: [offset, byte, filter]."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, text, length): every text cut into windows; the last one is filled up."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[:-1][text] + order * WINDOW
    length = np.minimum(WINDOW, offsets[1:][text] - start)
    at = start[:, None] + np.arange(WINDOW)
    inputs = lower_bytes(data)[np.minimum(at, max(0, len(data) - 1))] if len(text) else np.zeros((0, WINDOW), np.uint8)
    inputs[np.arange(WINDOW) >= length[:, None]] = FILLER
    return inputs, text, length


def _responses(inputs: np.ndarray, tables: list[np.ndarray] | np.ndarray, step: int = 1) -> np.ndarray:
    """Filter responses [window, position, filter]; each table is for the input ``step`` places after the last one's."""
    positions = WINDOW - len(tables) * step + 1
    out = tables[0][inputs[:, :positions]]
    for k in range(1, len(tables)):
        out += tables[k][inputs[:, k * step : k * step + positions]]
    return out


def pair_tables(network: ByteNetwork) -> list[list[np.ndarray]]:
    """For each width the filter weights of every two neighbouring bytes."""
    return [[(t[k][:, None] + t[k + 1][None]).reshape(SYMBOLS * SYMBOLS, -1) for k in range(0, len(t), 2)] for t in network.tables]


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def predict(inputs: np.ndarray, network: ByteNetwork, pairs: list[list[np.ndarray]]) -> np.ndarray:
    """Language probabilities of each window."""
    out = []
    for start in range(0, len(inputs), 256):
        part = inputs[start : start + 256].astype(np.int32)
        part = np.concatenate([part[:, :-1] * SYMBOLS + part[:, 1:], part[:, -1:]], axis=1)
        pooled = np.concatenate([_responses(part, tables, 2).max(axis=1) for tables in pairs], axis=1)
        out.append(_softmax(np.maximum(pooled + network.bias, 0) @ network.output + network.output_bias))
    return np.concatenate(out) if out else np.zeros((0, len(network.languages)))


def fit_languages(docs: DataFrame, labels: DataFrame, texts: int = TRAIN_TEXTS, epochs: int = 6) -> ByteNetwork | None:
    """Train on the ``docs`` that ``labels`` (``doc_id``, ``lang``) covers; None without labelled text."""
    rows = sample_per_label(docs, labels, "lang", texts, TRAIN_CHARS)
    if not rows:
        return None
    languages = sorted({r["label"] for r in rows})
    encoded = [lower_bytes(np.frombuffer(r["text"].encode(), np.uint8)) for r in rows]
    offsets = np.cumsum([0, *map(len, encoded)])
    inputs, text, length = windows(np.concatenate(encoded), offsets)
    inputs, text = inputs[length >= WINDOW // 4], text[length >= WINDOW // 4]
    if not len(inputs):
        inputs, text, _ = windows(np.concatenate(encoded), offsets)
    target = np.array([languages.index(r["label"]) for r in rows])[text]
    random = np.random.default_rng(3)
    shares = np.bincount(target, minlength=len(languages)) / len(target)
    parts = [random.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [np.zeros(FILTERS * len(WIDTHS), np.float32), random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(epochs):
        order = random.permutation(len(inputs))
        for start in range(0, len(order), 64):
            chosen = order[start : start + 64]
            x, y, step = inputs[chosen], target[chosen], step + 1
            *tables, bias, output, output_bias = parts
            responses = [_responses(x, table) for table in tables]
            best = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1) + bias
            active = np.maximum(pooled, 0)
            error = _softmax(active @ output + output_bias)
            error[np.arange(len(y)), y] -= 1
            error *= (1 / shares[y] / len(languages) / len(y))[:, None]
            back = (error @ output.T) * (pooled > 0)
            gradients = []
            for k, table in enumerate(tables):
                own = back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient = np.zeros_like(table)
                for offset in range(len(table)):
                    symbol = x[np.arange(len(x))[:, None], best[k] + offset]
                    np.add.at(gradient[offset], (symbol, np.arange(FILTERS)[None]), own)
                gradients.append(gradient)
            gradients += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
            for k, gradient in enumerate(gradients):  # Adam
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient**2
                parts[k] = (parts[k] - 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    *tables, bias, output, output_bias = parts
    return ByteNetwork(languages, tables, bias, output, output_bias)


def identify_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, learned from those that ``labels`` (``doc_id, lang``) covers.

    Null languages are ignored; for the result see :func:`predict_languages`.
    """
    return predict_languages(docs, fit_languages(docs, labels))


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``: the likeliest learned language and its probability.

    A text that is null or has no letter gets ``und`` with score 0, and so does every text without a network.
    Repeated rows each get a row; other columns are ignored; an empty table gives an empty result.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        pairs = pair_tables(network)
        names = np.array([*network.languages, UNDETERMINED], dtype=object)
        for rows, data, offsets in text_blocks(batches, limit=1 << 18):
            inputs, text, length = windows(data, offsets)
            chances = predict(inputs, network, pairs) * length[:, None]
            sums = np.stack([np.bincount(text, c, rows.num_rows) for c in chances.T], axis=1)
            sums /= np.maximum(1, np.diff(offsets))[:, None]
            known = rows.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(known, sums.argmax(axis=1), len(network.languages))
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"),
                "lang_pred": pa.array(names[best], pa.string()),
                "score": pa.array(np.where(known, np.minimum(1, sums.max(axis=1)), 0.0), pa.float64()),
            })

    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    return docs.select("doc_id", "text", has_letter.alias("has_letter")).mapInArrow(identify, schema)
