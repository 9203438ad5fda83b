"""Shared text helpers: native column builders, and numpy views of Arrow text columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of whole texts handled at once in a task; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_TABLE = np.arange(256, dtype=np.uint8)
_LOWER_TABLE[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z only; a null text counts as empty. Texts that are all ASCII take a faster way."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into (rows, bytes, offsets) of at most ``limit`` text bytes; null texts are empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
            start = end


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z in UTF-8 bytes."""
    return _LOWER_TABLE[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte bounds of the white-space separated words, and each text's first word index."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process (differences of a running polynomial)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers = np.full(len(data), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([[np.uint64(0)], np.add.accumulate(_BYTE_CODES[data] * powers)])
    back = np.full(len(data), _UNSTEP)
    back[0] = 1
    back = np.multiply.accumulate(back)
    return mix_bits((sums[ends] - sums[starts]) * back[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` words in a row; a shorter text is one shingle as a whole."""
    run = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        run = run * _STEP + words[k : k + len(run)]
    run = mix_bits(run)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(run[a : b - width + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = np.uint64((int(whole) * int(_STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix_bits(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
