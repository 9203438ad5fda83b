"""Language-model scores from a probabilistic suffix tree over words and, for words never seen, over their bytes.

The model predicts a text word by word, each in the state of its longest kept context, of up to ``WORD_DEPTH`` preceding
words. A context becomes a state if the training texts follow it clearly differently from its own suffix (its divergence,
weighted by how often it occurs). Longer ones are tried wherever words stand together more often than by chance. The followers that stand out are discounted, and what that leaves goes to the suffix. In the empty context a word
has its frequency in the training texts. A new word is spelled byte by byte, with the chance that one turns up (the share of
training words that occur only once).

Spelling follows the same rule over bytes, learned from the distinct training words: of all contexts of up to ``DEPTH``
preceding bytes of a word, a longer one is only kept if it predicts the next byte clearly differently from its own
suffix, and its distribution is smoothed with that suffix's. All 256 byte values stand for themselves.

Counts come from all training texts and are summed and tested by Spark. The vocabulary and the word states grow with the
corpus: the ``FREQUENT_WORDS`` most frequent words and the most frequent states, up to ``HELD_STATES``, serve most of
all running words and are looked up inside the task, which also holds a bitmap of all states, so that it only asks
for those that may exist. Only these and rare words are shuffled to meet their counts and states.

Next to the model's score stands a plain word-frequency baseline over the same training texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, FloatType, LongType, StructType

from fraudlens.llm.text import lower_bytes, mix_bits, text_blocks, word_bounds, word_hashes
from fraudlens.session import fresh_path

#: Preceding words that a context may have.
WORD_DEPTH = 3
#: Preceding bytes of a word that a spelling context may have.
DEPTH = 4
#: Bits of information over all its occurrences that a longer context must add to be kept.
LEAST_GAIN = 20.0
#: And those that a follower must add to be kept in its context.
LEAST_PAIR_GAIN = 4.0
#: Weight of the shorter context's distribution in spelling, in occurrences.
PRIOR = 4.0
#: Occurrences taken from each kept pair for followers not seen.
DISCOUNT = 0.75
#: Words whose counts every task holds (16 bytes each), also while Spark tests contexts.
FREQUENT_WORDS = 500_000
#: Contexts, and runs of one with a follower, that every task holds (12 to 16 bytes each).
HELD_STATES = 2_000_000
#: The bitmap of all states has 2 to this power bits; a fuller one only makes tasks ask more often.
MAP_BITS = 27
#: Parts in which texts are scored if tasks can't hold all states, so that only one part's lookups take up disk at a time.
SCORED_PARTS = 3
#: Keys a task gathers before it sums their counts; it hands them on if more than half of them differ.
_HELD_KEYS = 1_000_000
#: The same for longer contexts, whose keys have word numbers beside them.
_HELD_LONGER = 500_000
#: Bytes of texts that a task works on at once, and that it gets at once (a longer text comes alone).
_BLOCK_BYTES, _BATCH_BYTES = 1 << 18, 1 << 21
#: Texts for each bucket in which counts are added up.
BUCKET_ROWS = 400
_SPACE = 32
#: Spark deletes what a query has shuffled as soon as it ends, and hands tasks small batches of rows.
_FRUGAL = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
}
#: Stand for the start and the end of a text among word hashes.
_TEXT_START, _TEXT_END = 1 << 32, 2 << 32
_REST = ArrayType(StructType().add("word", LongType()).add("spelled", FloatType()).add("follows", FloatType()).add("key", LongType()).add("own", BooleanType()))
_ASKED = ArrayType(StructType().add("key", LongType()).add("alone", FloatType()))


@dataclass(frozen=True)
class Spelling:
    """Kept byte contexts: ``first`` has each byte's chance without one; contexts and their next bytes are sorted by key."""

    first: np.ndarray
    contexts: np.ndarray
    shorter: np.ndarray
    steps: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class HeldStates:
    """The most frequent word states, sorted.

    ``stay`` is the chance a context leaves to its suffix (1 if it is no state). ``pairs`` are contexts with a follower, and
    ``follows`` what they and their suffixes add to the follower's chance in the empty context, as a multiple of what all these
    contexts leave to it. ``all_contexts`` and ``all_pairs`` say that there are no others; ``bitmap`` has the bits of every
    pair and every context of several words, held or not.
    """

    contexts: np.ndarray
    stay: np.ndarray
    all_contexts: bool
    pairs: np.ndarray
    follows: np.ndarray
    all_pairs: bool
    bitmap: np.ndarray


@dataclass(frozen=True)
class Totals:
    """Training totals: tokens, ends, the baseline's divisor, and the chances of a known and of a new word."""

    tokens: int
    ends: int
    divisor: float
    whole: float
    spelled: float


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at these places as an Arrow column."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _neighbours(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(preceding, following) for every word and every end of a text, in order."""
    bounds = first + np.arange(len(first))
    following = np.full(int(bounds[-1]), _TEXT_END, np.int64)
    is_word = np.ones(len(following), bool)
    is_word[bounds[1:] - 1] = False
    following[is_word] = words
    preceding = np.concatenate([[_TEXT_START], following[:-1]])
    preceding[bounds[:-1]] = _TEXT_START
    return preceding, following


def _numbers(words: np.ndarray) -> np.ndarray:
    """The upper half of each word hash, which stands for the word in pairs; the few words that share one count together."""
    return (words.view(np.uint64) >> np.uint64(32)).view(np.int64)


def _pair_keys(preceding: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Both words' numbers as one."""
    return (_numbers(preceding) << 32) | _numbers(following)


def _contexts(preceding: np.ndarray, following: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(contexts, pairs): keys of the last 1 to ``depth`` words before every word, and of these with the word itself.

    There is a column for each length. A pair is the next word's context of one more word. Where a text has fewer words
    before, both keys are 0.
    """
    contexts, pairs = np.zeros((2, len(following), depth), np.int64)
    contexts[:, 0], pairs[:, 0] = _numbers(preceding), _pair_keys(preceding, following)
    number = _numbers(following).view(np.uint64)
    for k in range(1, depth):
        contexts[1:, k] = np.where(preceding[1:] == _TEXT_START, 0, pairs[:-1, k - 1])
        pairs[:, k] = np.where(contexts[:, k] == 0, 0, mix_bits(contexts[:, k].view(np.uint64) * np.uint64(3) + number).view(np.int64))
    return contexts, pairs


def _spread(keys: np.ndarray) -> np.ndarray:
    return mix_bits(keys.view(np.uint64))


def _unspread(keys: np.ndarray) -> np.ndarray:
    """The keys that ``_spread`` has mixed."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        keys = (keys ^ (keys >> np.uint64(shift)) ^ (keys >> np.uint64(2 * shift))) * np.uint64(pow(factor, -1, 2**64))
    return keys.view(np.int64)


def _packed(numbers: np.ndarray) -> bytes:
    """Equal bytes of neighbouring numbers side by side, which shuffles compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _sum_up(parts: list[tuple[np.ndarray, np.ndarray, pa.Array | np.ndarray | None]]) -> tuple[np.ndarray, np.ndarray, pa.Array | np.ndarray | None]:
    """Distinct keys in order, with their counts added up and one text (or row of word numbers) each."""
    keys, counts, texts = zip(*parts)
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if isinstance(texts[0], np.ndarray):
        texts = np.concatenate(texts)[order[first]]
    else:
        texts = None if texts[0] is None else pa.concat_arrays(texts).take(pa.array(order[first]))
    return keys[first], np.add.reduceat(counts[order], first), texts


def _by_bucket(part: tuple[np.ndarray, np.ndarray, pa.Array | np.ndarray | None], bits: int) -> pa.RecordBatch:
    """A row per bucket (the keys' first ``bits`` bits) with its keys, as differences, and their counts."""
    keys, counts, texts = part
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(keys)]])
    spans = list(zip(edges[:-1], edges[1:]))
    if isinstance(texts, np.ndarray):
        words = pa.array([texts[a:b].tobytes() for a, b in spans], pa.binary())
    else:
        words = pa.nulls(len(spans), pa.list_(pa.string())) if texts is None else pa.ListArray.from_arrays(pa.array(edges, pa.int32()), texts)
    return pa.record_batch({
        "bucket": pa.array(bucket[edges[:-1]]), "has_text": pa.array([texts is not None] * len(spans)),
        "keys": pa.array([_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
        "counts": pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary()), "words": words,
    })


def _released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; then Arrow returns the memory it has freed, which the next task of this process could not use for arrays."""
    yield from batches
    pa.default_memory_pool().release_unused()


def _count(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of words, with their text, and of words with the next word, without one; in buckets of keys."""
    held: dict[bool, list[tuple[np.ndarray, np.ndarray, pa.Array | None]]] = {True: [], False: []}
    for _, data, offsets in text_blocks(batches, limit=_BLOCK_BYTES):
        data = lower_bytes(data)
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends).view(np.int64)
        if len(words):
            names, place, counts = np.unique(_spread(words), return_index=True, return_counts=True)
            held[True].append((names, counts, _texts(data, starts[place], ends[place])))
        held[False].append((*np.unique(_spread(_pair_keys(*_neighbours(words, first))), return_counts=True), None))
        for has_text, parts in held.items():
            if sum(len(part[0]) for part in parts) > _HELD_KEYS:
                held[has_text] = [_sum_up(parts)]
                if len(held[has_text][0][0]) > _HELD_KEYS // 2:
                    yield _by_bucket(held[has_text].pop(), bits)
    for parts in held.values():
        if parts:
            yield _by_bucket(_sum_up(parts), bits)


def _count_longer(batches: Iterator[pa.RecordBatch], bits: int, depth: int, bitmap: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Occurrences of contexts of ``depth`` words with the next word; in buckets. The context and its suffix with the word need their bits.

    Beside each key stand the numbers of its last ``depth - 1`` words, from which ``_parents`` finds the other two keys.
    """
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _, data, offsets in text_blocks(batches, limit=_BLOCK_BYTES):
        data = lower_bytes(data)
        starts, ends, first = word_bounds(data, offsets)
        contexts, pairs = _contexts(*_neighbours(word_hashes(data, starts, ends).view(np.int64), first), depth)
        wanted = np.flatnonzero(contexts[:, -1])
        for keys in contexts[:, -1], pairs[:, -2]:
            wanted = wanted[_has_bit(bitmap, keys[wanted])]
        if len(wanted):
            keys, place, counts = np.unique(_spread(pairs[wanted, -1]), return_index=True, return_counts=True)
            last = wanted[place][:, None] + np.arange(2 - depth, 1)
            held.append((keys, counts, pairs[last, 0].astype(np.uint32)))
        if sum(len(part[0]) for part in held) > _HELD_LONGER:
            held = [_sum_up(held)]
            if len(held[0][0]) > _HELD_LONGER // 2:
                yield _by_bucket(held.pop(), bits)
    if held:
        yield _by_bucket(_sum_up(held), bits)


def _parents(pairs: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(contexts, shorter): the pairs' contexts, and the pairs without their first word. ``last`` has the numbers of all words but the first two."""
    numbers = list(last.astype(np.uint64).T)
    begins = [pairs.view(np.uint64)]
    for number in reversed(numbers):
        begins.append((_unspread(begins[-1]).view(np.uint64) - number) * np.uint64(pow(3, -1, 2**64)))
    shorter = (begins[-1] << np.uint64(32)) | numbers[0]
    for number in numbers[1:]:
        shorter = mix_bits(shorter * np.uint64(3) + number)
    return begins[1].view(np.int64), shorter.view(np.int64)


def _merged(batches: Iterator[pa.RecordBatch], texts_of: Callable) -> Iterator[tuple[bool, tuple]]:
    """Counts of all tasks added up, a bucket at a time, and whether they have texts."""
    current, parts = None, []
    for batch in batches:
        for row, (bucket, has_text) in enumerate(zip(batch["bucket"].to_pylist(), batch["has_text"].to_pylist())):
            if current not in (None, (bucket, has_text)):
                yield current[1], _sum_up(parts)
                parts = []
            current = bucket, has_text
            keys = np.cumsum(_unpacked(batch["keys"][row].as_py(), np.uint64), dtype=np.uint64)
            parts.append((keys, _unpacked(batch["counts"][row].as_py(), np.int64), texts_of(batch["words"][row]) if has_text else None))
    if parts:
        yield current[1], _sum_up(parts)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs with their counts. Pairs that occur only once are left out."""
    for has_text, (keys, counts, texts) in _merged(batches, lambda words: words.values):
        kept = np.flatnonzero(counts >= (1 if has_text else 2))
        texts = texts.take(pa.array(kept)) if has_text else pa.nulls(len(kept), pa.string())
        yield pa.record_batch({"key": pa.array(_unspread(keys[kept])), "word": texts, "n": pa.array(counts[kept])})


def _merge_longer(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    for _, (keys, counts, last) in _merged(batches, lambda words: np.frombuffer(words.as_py(), np.uint32).reshape(-1, depth - 1)):
        kept = np.flatnonzero(counts >= 2)
        pairs = _unspread(keys[kept])
        contexts, shorter = _parents(pairs, last[kept])
        yield pa.record_batch({"key": pa.array(pairs), "context": pa.array(contexts), "shorter": pa.array(shorter), "n": pa.array(counts[kept])})


def count_words(texts: DataFrame, rows: int) -> DataFrame:
    """``key, word, n``: every word of ``texts``, and (``word`` null) every pair of neighbouring words that occurs again.

    ``rows`` is their number; there is a bucket for about ``BUCKET_ROWS`` of them.
    """
    bits = max(6, (rows // BUCKET_ROWS).bit_length())
    counted = texts.select("text").mapInArrow(lambda b: _released(_count(b, bits)), "bucket long, has_text boolean, keys binary, counts binary, words array<string>")
    return counted.repartition("bucket").sortWithinPartitions("bucket", "has_text").mapInArrow(
        lambda b: _released(_merge(b)), "key long, word string, n long")


def count_longer(texts: DataFrame, rows: int, depth: int, bitmap: Broadcast) -> DataFrame:
    """``key, context, shorter, n``: contexts of ``depth`` words with a follower that occur again.

    ``shorter`` is the key of the same without its first word. Only those are counted for which it and ``context`` have their bits in ``bitmap``.
    """
    bits = max(6, (rows // BUCKET_ROWS).bit_length())
    counted = texts.select("text").mapInArrow(
        lambda b: _released(_count_longer(b, bits, depth, bitmap.value)), "bucket long, has_text boolean, keys binary, counts binary, words binary")
    return counted.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda b: _released(_merge_longer(b, depth)), "key long, context long, shorter long, n long")


def _byte_steps(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(keys, first step of each word): for every byte of the words and a space after each, a key per context length.

    A key holds the context's length, its bytes (the latest lowest) and, in the lowest 8 bits, the next byte. Before a word
    stand spaces.
    """
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0] + np.arange(len(words))
    stream = np.full(len(data) + len(words), _SPACE, np.int64)
    stream[np.arange(len(data)) + np.repeat(np.arange(len(words)), np.diff(offsets))] = data
    place = np.arange(len(stream)) - np.repeat(starts, np.diff(offsets) + 1)
    keys = np.empty((DEPTH + 1, len(stream)), np.int64)
    keys[0] = context = stream
    for back in range(1, DEPTH + 1):
        before = np.full(len(stream), _SPACE)
        before[back:] = stream[: max(0, len(stream) - back)]
        context = context + (np.where(place >= back, before, _SPACE) << (8 * back))
        keys[back] = context + (back << 40)
    return keys, starts


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, counts = np.unique(_byte_steps(batch.column(0))[0], return_counts=True)
        depth = keys >> 40
        shorter = np.where(depth > 0, (keys & ((1 << (8 * depth)) - 1)) + ((depth - 1) << 40), -1)
        yield pa.record_batch({"step": pa.array(keys), "shorter": pa.array(shorter), "n": pa.array(counts, pa.int64())})


def fit_spelling(words: DataFrame) -> Spelling:
    """Learn how the distinct words of the column ``word`` are spelled.

    Spark tests the contexts, and only the kept ones are collected: strings of up to ``DEPTH`` bytes with
    ``LEAST_GAIN`` bits of evidence.
    """
    steps = words.select("word").mapInArrow(_count_steps, "step long, shorter long, n long").groupBy("step", "shorter").agg(F.sum("n").alias("n"))
    tables = _Tables(words.sparkSession)
    counted = tables.store(steps)
    context = F.shiftright("step", 8)
    totals = counted.groupBy(context.alias("context")).agg(F.sum("n").alias("total"))
    steps = counted.withColumn("context", context).join(totals, "context")
    above = steps.select(F.col("step").alias("shorter"), (F.col("n") / F.col("total")).alias("expected"))
    gain = F.sum(F.col("n") * F.log2(F.col("n") / F.col("total") / F.col("expected")))
    kept = steps.join(above, "shorter").groupBy("context").agg(gain.alias("gain")).where(F.col("gain") >= LEAST_GAIN).select("context")
    found = steps.join(kept, "context").unionByName(steps.where("shorter = -1")).select("step", "context", "n", "total").toArrow().sort_by("step")
    tables.drop(counted)
    step, context, n, total = (found[c].to_numpy() for c in ("step", "context", "n", "total"))
    alone = context == 0
    first = np.ones(256)
    first[step[alone]] += n[alone]
    contexts, place = np.unique(context[~alone], return_index=True)
    total = total[~alone] + PRIOR
    return Spelling(first / first.sum(), contexts, PRIOR / total[place], step[~alone], n[~alone] / total)


def spelled_chances(words: pa.Array, spelling: Spelling) -> np.ndarray:
    """log10 of each word's chance, byte by byte in the longest kept context."""
    if not len(words):
        return np.zeros(0)
    keys, starts = _byte_steps(words)
    chance = spelling.first[keys[0]]
    for depth in range(1, DEPTH + 1):
        shorter = _found(spelling.contexts, spelling.shorter, keys[depth] >> 8, 1.0)
        chance = _found(spelling.steps, spelling.chances, keys[depth], 0.0) + shorter * chance
    return np.add.reduceat(np.log10(chance), starts)


def _matched(pairs: DataFrame, words: DataFrame, word: str, level: int, all_common: bool) -> DataFrame:
    """Inner join on ``word``. Words from ``level`` on, ``FREQUENT_WORDS`` at most, are broadcast, so none gathers all its pairs in one task."""
    if all_common:
        return pairs.join(F.broadcast(words), word)
    is_common = _level("often") >= level
    common = F.broadcast(words.where(is_common))
    others = pairs.join(F.broadcast(words.where(is_common).select(word)), word, "left_anti")
    return pairs.join(common, word).unionByName(others.join(words.where(~is_common), word))


def telling_pairs(pairs: DataFrame, numbers: DataFrame, tokens: int, common: tuple[int, bool]) -> DataFrame:
    """``key, n, preceding, often, alone``: the pairs that occur clearly more often than their words would meet by chance.

    ``pairs`` has ``key, n, preceding, following``, and ``numbers`` how ``often`` each word's ``number`` occurs. ``alone`` is the
    following word's share of all words.
    """
    both = _matched(pairs, numbers.withColumnRenamed("number", "following"), "following", *common)
    both = both.select("key", "n", "preceding", (F.col("often") / F.lit(max(1, tokens))).alias("alone"))
    both = _matched(both, numbers.withColumnRenamed("number", "preceding"), "preceding", *common)
    return both.where(F.col("n") * F.log2(F.col("n") / F.col("often") / F.col("alone")) >= LEAST_PAIR_GAIN).select("key", "n", "preceding", "often", "alone")


def with_suffixes(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """``key, n, context, alone, left, before``: ``pairs`` of longer contexts with what their suffix says of the follower.

    ``shorter`` is what ``_grown`` returned for contexts of one word less. ``alone`` is the follower's chance after the suffix, ``left``
    what the suffix leaves to the empty context and ``before`` its ``follows``.
    """
    suffixes = shorter.select(F.col("key").alias("shorter"), "alone", "left", F.col("follows").alias("before"))
    return pairs.join(suffixes, "shorter").drop("shorter")


def longer_pairs(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """``key, n, preceding, often, alone, left, before, tells``: the rows of ``with_suffixes``, and whether the follower stands out."""
    contexts = shorter.select(F.col("key").alias("context"), F.col("n").alias("often"))
    tells = F.col("n") * F.log2(F.col("n") / F.col("often") / F.col("alone")) >= LEAST_PAIR_GAIN
    return pairs.join(contexts, "context").select(
        "key", "n", F.col("context").alias("preceding"), "often", "alone", "left", "before", tells.alias("tells"))


def word_contexts(telling: DataFrame) -> DataFrame:
    """``preceding, often, stay``: what the contexts leave to their suffix; null for those that fail the divergence test."""
    gain = F.sum(F.col("n") * F.log2((F.col("n") - DISCOUNT) / F.col("often") / F.col("alone")))
    tested = telling.groupBy("preceding", "often").agg(
        (1 - F.sum(F.col("n") - DISCOUNT) / F.col("often")).alias("stay"), (F.col("often") - F.sum("n")).alias("others"), gain.alias("gain"))
    passed = F.col("gain") + F.col("others") * F.log2("stay") >= LEAST_GAIN
    return tested.select("preceding", "often", F.when(passed, F.col("stay")).alias("stay"))


@contextmanager
def _frugally(spark: SparkSession) -> Iterator[None]:
    """Queries that run herein have the settings of ``_FRUGAL``."""
    before = {name: spark.conf.get(name) for name in _FRUGAL}
    try:
        for name, value in _FRUGAL.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _level(n: str) -> Column:
    return F.floor(8 * F.log2(n))


def _held_level(rows: DataFrame, n: str, limit: int) -> tuple[int, bool]:
    """(the lowest level of ``n`` from which on at most ``limit`` rows lie, whether these are all rows)."""
    sizes = sorted(((r["level"], r["count"]) for r in rows.groupBy(_level(n).alias("level")).count().collect()), reverse=True)
    lowest, held = (sizes[0][0] + 1 if sizes else 0), 0
    for level, size in sizes:
        held += size
        if held > limit:
            return lowest, False
        lowest = level
    return lowest, True


def _has_bit(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place, bits = _marks(keys)
    return bitmap[place] & bits == bits


def _marks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, bits): the number of the bitmap that each key has bits in, and up to three bits of it, so that few other keys have them all."""
    mixed = mix_bits(keys.view(np.uint64))
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (mixed & low) | one << (mixed >> np.uint64(6) & low) | one << (mixed >> np.uint64(12) & low)
    return (mixed >> np.uint64(70 - MAP_BITS)).view(np.int64), bits.view(np.int64)


def _slot_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place, bits = _marks(batch.column(0).to_numpy())
        yield pa.record_batch({"place": pa.array(place), "bits": pa.array(bits)})


def _bitmap(keys: DataFrame) -> np.ndarray:
    """The bits of all keys, put together by Spark."""
    with _frugally(keys.sparkSession):
        bits = keys.mapInArrow(_slot_words, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bitmap[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap


def _held(contexts: DataFrame, all_contexts: bool, followers: DataFrame, pair_level: int, all_pairs: bool, bitmap: np.ndarray) -> HeldStates:
    """What every task holds: these contexts, the followers from ``pair_level`` on, and the bitmap."""
    stays = contexts.select("preceding", F.col("stay").cast("float")).toArrow().sort_by("preceding")
    pairs = followers.where(_level("n") >= pair_level).select("key", "follows").toArrow().sort_by("key")
    return HeldStates(
        stays["preceding"].to_numpy(), stays["stay"].to_numpy(), all_contexts,
        pairs["key"].to_numpy(), pairs["follows"].to_numpy(), all_pairs, bitmap)


def _found(sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float) -> np.ndarray:
    """The value of each key, or ``default``. Keys are looked up in order, which is kinder to the processor's cache."""
    out = np.full(len(keys), default)
    if len(sorted_keys):
        order = np.argsort(keys)
        ordered = keys[order]
        at = np.minimum(np.searchsorted(sorted_keys, ordered), len(sorted_keys) - 1)
        hit = sorted_keys[at] == ordered
        out[order[hit]] = values[at[hit]]
    return out


def _lists(text: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """``values``, which belong to the texts ``text`` in order, as one list per text."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(text, minlength=rows))]), pa.int32()), values)


def _score(
    batches: Iterator[pa.RecordBatch], spelling: Spelling, states: HeldStates, known: np.ndarray, known_counts: np.ndarray, totals: Totals
) -> Iterator[pa.RecordBatch]:
    """Per text: both scores over what the task can look up, and what is left.

    ``rest`` has the words that are not frequent, ``asked`` the pairs of the other words and ends that may be states and are
    not held, and ``contexts`` the contexts that may be one. A word of ``rest`` has a row of its own and one for every
    longer context that may be asked for. Only texts that were held out have new words to spell.
    """
    for rows, data, offsets in text_blocks(batches, limit=_BLOCK_BYTES):
        data = lower_bytes(data)
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends).view(np.int64)
        size = rows.num_rows
        text = np.repeat(np.arange(size), np.diff(first) + 1)
        preceding, following = _neighbours(words, first)
        is_end = np.zeros(len(text), bool)
        is_end[first[1:] + np.arange(size)] = True
        # The chance in a word's state is `stay * (chance in the empty context + follows)`, where `stay` is the product over the
        # state and its suffixes; it is taken out of the sum.
        contexts, pairs = _contexts(preceding, following, WORD_DEPTH)
        is_context = contexts != 0
        is_context[:, 1:] &= _has_bit(states.bitmap, contexts[:, 1:])
        stay = _found(states.contexts, states.stay, contexts[is_context], 1.0 if states.all_contexts else np.nan)
        context_text = text[np.nonzero(is_context)[0]]
        no_stay = np.isnan(stay)
        # A pair's suffixes are at least as frequent, so they are held if it is, and its `follows` includes theirs.
        follows, unknown = np.zeros(len(text)), np.zeros(pairs.shape, bool)
        for k in range(WORD_DEPTH):
            may_follow = np.flatnonzero((pairs[:, k] != 0) & _has_bit(states.bitmap, pairs[:, k]))
            found = _found(states.pairs, states.follows, pairs[may_follow, k], 0.0 if states.all_pairs else np.nan)
            unknown[may_follow, k] = np.isnan(found)
            follows[may_follow] = np.fmax(follows[may_follow], found)

        count = _found(known, known_counts, following, 0.0)
        count[is_end] = 0
        frequent = count > 0
        rest = ~is_end & ~frequent
        alone = totals.whole * np.where(is_end, totals.ends, count) / max(1, totals.tokens)
        alone[is_end & (totals.ends == 0)] = totals.spelled / 256
        score = np.bincount(text[~rest], np.log10(alone[~rest] + follows[~rest]), size)
        score += np.bincount(context_text[~no_stay], np.log10(stay[~no_stay]), size)
        asked, asked_for = np.nonzero(unknown & ~rest[:, None])
        unknown[:, 0] = True
        left, left_for = np.nonzero(unknown & rest[:, None])
        base = np.bincount(text[frequent], np.log10((count[frequent] + 0.1) / totals.divisor), size)
        spelled = np.zeros(len(text))
        new = rest & rows.column("held_out").to_numpy(zero_copy_only=False).astype(bool)[text]
        own = np.cumsum(~is_end)[new] - 1
        spelled[new] = spelled_chances(_texts(data, starts[own], ends[own]), spelling)
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "row": rows.column("row"), "held_out": rows.column("held_out"),
            "n_tokens": pa.array(np.diff(first) + 1, pa.int64()),
            "score": pa.array(score, pa.float64()),
            "n_frequent": pa.array(np.bincount(text[frequent], minlength=size), pa.int64()),
            "frequent_score": pa.array(base, pa.float64()),
            "rest": _lists(text[left], size, pa.StructArray.from_arrays(
                [pa.array(following[left], pa.int64()), pa.array(spelled[left].astype(np.float32), pa.float32()),
                 pa.array(follows[left].astype(np.float32), pa.float32()), pa.array(pairs[left, left_for], pa.int64()), pa.array(left_for == 0)],
                ["word", "spelled", "follows", "key", "own"])),
            "asked": _lists(text[asked], size, pa.StructArray.from_arrays(
                [pa.array(pairs[asked, asked_for], pa.int64()), pa.array(np.log10(alone[asked]).astype(np.float32), pa.float32())], ["key", "alone"])),
            "contexts": _lists(context_text[no_stay], size, pa.array(contexts[is_context][no_stay], pa.int64())),
        })


class _Tables:
    """Tables written to new folders below the shared one, compressed and by column, unlike a checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        path = fresh_path(self.spark, "likelihoods")
        with _frugally(self.spark):
            rows.write.parquet(path)
        table = self.spark.read.parquet(path)
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``store`` returned and nothing reads any more."""
        for table in tables:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _grown(pairs: DataFrame) -> DataFrame:
    """``key, n, alone, left, before, follows, is_state``: pairs joined with their contexts' ``stay``, as the next longer contexts need them.

    ``follows`` adds to ``before`` the pair's own chance, as a multiple of what its context and all suffixes leave (``left``). A
    pair that is no state has the chance that its suffix gives it.
    """
    is_state = F.col("tells") & F.col("stay").isNotNull()
    stay = F.coalesce("stay", F.lit(1.0))
    left, share = F.col("left") * stay, F.col("n") / F.col("often")
    follows = F.col("before") + F.when(is_state, (F.col("n") - DISCOUNT) / F.col("often") / left).otherwise(0.0)
    return pairs.select(
        "key", "n", F.when(is_state, share).otherwise(F.col("alone") * stay).alias("alone"), left.alias("left"),
        F.col("before").cast("float").alias("before"), follows.cast("float").alias("follows"), is_state.alias("is_state"))


def _looked_up(scored: DataFrame, words: DataFrame, others: DataFrame | None, contexts: DataFrame | None, totals: Totals) -> DataFrame:
    """The result for the texts that ``_score`` returned, with what tasks could not look up: rare ``words``, and ``others`` and ``contexts`` if any."""
    rare = scored.select("row", F.inline("rest")).join(words, "word", "left")
    base_log = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(totals.divisor))
    alone = F.coalesce(F.log10(F.lit(totals.whole / max(1, totals.tokens)) * F.col("n")), F.col("spelled") + log10(totals.spelled))
    own = F.col("own").cast("int")
    rare = rare.select(
        "row", "key", "own", "follows", alone.alias("alone"), (own * base_log).alias("base"), (own * F.col("n").isNotNull().cast("int")).alias("known"))
    none = [F.lit(0.0).alias("base"), F.lit(0).alias("known")]

    def chance(follows: str) -> Column:
        return F.coalesce(F.log10(F.pow(F.lit(10.0), "alone") + F.col(follows)), F.col("alone"))

    log = F.when(F.col("own"), chance("follows")).otherwise(0.0)
    if others is not None:
        asked = scored.select("row", F.inline("asked")).select("row", "key", F.lit(False).alias("own"), F.lit(0.0).cast("float").alias("follows"), "alone", *none)
        rare = rare.unionByName(asked).join(others, "key", "left")
        log = log + F.when(F.col("found").isNotNull(), chance("found") - chance("before")).otherwise(0.0)
    rare = rare.select("row", "base", "known", log.alias("log"))
    if contexts is not None:
        left = scored.select("row", F.explode("contexts").alias("preceding")).join(contexts, "preceding")
        rare = rare.unionByName(left.select("row", *none, F.log10("stay").alias("log")))
    rare = rare.groupBy("row").agg(F.sum("base").alias("rare_base"), F.sum("log").alias("rare_score"), F.sum("known").alias("n_rare"))
    end_log = log10((totals.ends + 0.1) / totals.divisor)
    base = F.col("frequent_score") + F.coalesce("rare_base", F.lit(0.0)) + end_log
    seen = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + (1 if totals.ends else 0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", seen.alias("n_known"), F.lit(totals.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def text_likelihoods(docs: DataFrame, held_out: str, held_states: int = HELD_STATES) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Rows where the expression ``held_out`` is true are scored but not learned from. ``score`` is the
    suffix tree's log10 probability of the text as a sequence of lower-cased words; ``base_score`` sums
    log10((c + 0.1) / (N + 0.1 * (V + 1))) over its words and one end (c: training occurrences, N: all
    training tokens, V: distinct ones). ``n_known`` counts the tokens seen in training. Null and empty texts
    consist of the end alone. Ids may be null or repeat; other columns are ignored. Without
    training rows every word is spelled with equally likely bytes. ``held_states`` changes how states are
    looked up, not the scores.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    ends = training.count()
    tables = _Tables(spark)
    counted = tables.store(count_words(training, ends))

    words = tables.store(counted.where("word is not null").select(F.col("key").alias("word"), "n"))
    spelling = fit_spelling(counted.where("word is not null"))
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("n") == 1)).first()
    tokens, distinct = total[0] + ends, total[1] + (ends > 0)
    new = min(0.99, (total[2] + 1) / (tokens + 2))
    totals = Totals(tokens, ends, tokens + 0.1 * (distinct + 1), 1 - new, new)
    edges = spark.range(_TEXT_START, _TEXT_END + 1, _TEXT_END - _TEXT_START, 1).select(F.col("id").alias("word"), F.lit(ends).cast("long").alias("n"))
    numbers = words.unionByName(edges).groupBy(F.shiftrightunsigned("word", 32).alias("number")).agg(F.sum("n").alias("often"))
    # A pair is never more frequent than its words.
    numbers = tables.store(numbers.where("often > 1"))
    common = _held_level(numbers, "often", FREQUENT_WORDS)
    pairs = counted.where("word is null").select(
        "key", "n", F.shiftrightunsigned("key", 32).alias("preceding"), F.col("key").bitwiseAND(F.lit(2**32 - 1)).alias("following"))
    telling = tables.store(telling_pairs(pairs, numbers, tokens, common))
    contexts = tables.store(word_contexts(telling))
    begun = telling.withColumns({"left": F.lit(1.0), "before": F.lit(0.0), "tells": F.lit(True)})
    latest = tables.store(_grown(_matched(begun.drop("often"), contexts, "preceding", *common)))
    tables.drop(counted, numbers, telling)
    grown = [latest]
    stays = [contexts]
    contexts, followers = contexts.where("stay is not null"), latest.where("is_state")
    state_keys = followers.select("key")
    for depth in range(2, WORD_DEPTH + 1):
        tried = spark.sparkContext.broadcast(_bitmap(latest.select("key")))
        # Stored after each step, so that what it has shuffled is gone when the next one shuffles.
        repeated = tables.store(count_longer(training, ends, depth, tried))
        tried.destroy()
        joined = tables.store(with_suffixes(repeated, latest))
        tables.drop(repeated)
        longer = longer_pairs(joined, latest)
        # Only still longer contexts need the pairs that are no states.
        longer = tables.store(longer if depth < WORD_DEPTH else longer.where("tells"))
        tables.drop(joined)
        tested = tables.store(word_contexts(longer.where("tells")).where("stay is not null"))
        latest = tables.store(_grown(longer.join(tested.select("preceding", "stay"), "preceding", "left" if depth < WORD_DEPTH else "inner")))
        tables.drop(longer)
        grown.append(latest)
        stays.append(tested)
        contexts, followers = contexts.unionByName(tested), followers.unionByName(latest.where("is_state"))
        state_keys = state_keys.unionByName(latest.where("is_state").select("key")).unionByName(tested.select(F.col("preceding").alias("key")))
    bitmap = _bitmap(state_keys)
    pair_level, all_pairs = _held_level(followers, "n", held_states)
    context_level, all_contexts = _held_level(contexts, "often", held_states)
    word_level, _ = _held_level(words, "n", FREQUENT_WORDS)
    states = _held(contexts.where(_level("often") >= context_level), all_contexts, followers, pair_level, all_pairs, bitmap)
    frequent = words.where(_level("n") >= word_level).toArrow().sort_by("word")
    # Tasks hold the other followers, and nothing else is read of what grew.
    others = None if all_pairs else tables.store(followers.where(_level("n") < pair_level).select("key", "before", F.col("follows").alias("found")))
    tables.drop(*grown)
    model = spark.sparkContext.broadcast((spelling, states, frequent["word"].to_numpy(), frequent["n"].to_numpy(), totals))
    del states, frequent  # tasks have their copy; the session's host needs none
    schema = rows.select("doc_id").schema.add("row", "long").add("held_out", "boolean").add("n_tokens", "long").add(
        "score", "double").add("n_frequent", "long").add("frequent_score", "double").add("rest", _REST).add(
        "asked", _ASKED).add("contexts", ArrayType(LongType()))
    rare_words, rare_contexts = words.where(_level("n") < word_level), None if all_contexts else contexts
    parts = 1 if all_pairs and all_contexts else SCORED_PARTS
    done = []
    for part in range(parts):
        # Parts go by the text, since ids may differ each time that `docs` is read.
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part) if parts > 1 else rows
        scored = tables.store(own.withColumn("row", F.monotonically_increasing_id()).mapInArrow(lambda b: _released(_score(b, *model.value)), schema))
        done.append(tables.store(_looked_up(scored, rare_words, others, rare_contexts, totals)))
        tables.drop(scored)
    model.destroy()
    tables.drop(words, *stays, *([] if all_pairs else [others]))
    return reduce(DataFrame.unionByName, done)
