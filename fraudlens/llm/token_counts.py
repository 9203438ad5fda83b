"""Token counts of whole texts through a digest cache.

A text's count depends only on its content and on the tokenizer, so counts are stored once under
(content digest, tokenizer digest). A run looks its texts up by digest, encodes one copy of each
text the cache lacks, and appends those counts to the cache. Exact copies, however many, cost one
encoding; a rerun over known texts costs none.

Only digests are grouped (with map-side partial aggregation), so a text that a third of all rows
repeat is one small row per task. Texts are shuffled once, by document id, to pick the chosen copy
of each missing text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "digest binary, n_tokens long"
#: Words whose counts a worker process remembers from task to task (about 150 bytes each).
REMEMBERED_WORDS = 1_000_000
_ENCODED_TOGETHER = 2_000


@cache
def _tokenizer(content: bytes):
    """The tokenizer of a vocabulary file's content, built once per worker process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_at_spaces(tokenizer) -> bool:
    """Whether a token never reaches across the space before a word, so that words can be counted alone."""
    import json

    spec = json.loads(tokenizer.to_str())
    split = spec.get("pre_tokenizer") or {}
    byte_level = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return byte_level and spec.get("normalizer") is None and all(
        " " not in t["content"] and not t["lstrip"] and not t["rstrip"] and not t["single_word"]
        for t in spec.get("added_tokens", [])
    )


@cache
def _remembered(content: bytes) -> dict[str, int]:
    """Counts of the words this worker process has met; the first ones met include the frequent ones."""
    return {}


def count_tokens(texts: list[str], content: bytes) -> list[int]:
    """Token counts without special tokens around the text.

    Byte-level vocabularies split before a lone space between two words, so a text is counted as
    the sum over its words, each encoded once and then remembered.
    """
    tokenizer = _tokenizer(content)
    if not _splits_at_spaces(tokenizer):
        return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    known = _remembered(content)
    pieces = [re.split(r"(?<=\S)(?= \S)", text) for text in texts]
    new = list({piece for own in pieces for piece in own if piece not in known})
    counts = {}
    for start in range(0, len(new), _ENCODED_TOGETHER):
        part = new[start : start + _ENCODED_TOGETHER]
        counts.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    if len(known) + len(counts) <= REMEMBERED_WORDS:
        known.update(counts)
        return [sum(map(known.__getitem__, own)) for own in pieces]
    return [sum([known[piece] if piece in known else counts[piece] for piece in own]) for own in pieces]


def _encode(batches: Iterator[pa.RecordBatch], content: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            counts = count_tokens(rows.column("text").fill_null("").to_pylist(), content)
            yield pa.record_batch({"digest": rows.column("digest"), "n_tokens": pa.array(counts, pa.int64())})


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The cache as it is now: one count per digest, empty before the first run."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    A null text counts as empty: 0 bytes and 0 tokens. Repeated rows each get a row. Ids may be
    null or repeat. Other columns are ignored. An empty table gives an empty result.
    ``tokenizer_file`` is read by Spark's session host and travels with the tasks; ``cache_dir`` is
    a shared folder holding one table of counts per tokenizer digest.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    import tokenizers

    version = hashlib.sha256(content + tokenizers.__version__.encode()).hexdigest()[:32]
    path = f"{cache_dir.rstrip('/')}/tokenizer={version}"
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    missing = keyed.groupBy("digest").agg(F.min("doc_id").alias("chosen")).join(_stored(spark, path), "digest", "left_anti")
    chosen = keyed.alias("k").join(
        missing.alias("m"), F.col("k.doc_id").eqNullSafe(F.col("m.chosen")) & (F.col("k.digest") == F.col("m.digest"))
    ).select("k.digest", "k.text")
    shared = spark.sparkContext.broadcast(content)
    chosen.mapInArrow(lambda batches: _encode(batches, shared.value), CACHE_SCHEMA).write.mode("append").parquet(path)
    counted = keyed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(
        _stored(spark, path), "digest"
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
