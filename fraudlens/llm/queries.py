"""The text operators applied to whole tables, with the parameters used in production.

Each function takes ``(spark, base_dir)``; ``base_dir`` holds ``documents``, ``labels``, ``benchmark`` and
``embeddings`` as Parquet tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.benchmark_overlap import benchmark_overlaps
from fraudlens.llm.jaccard_join import similar_texts
from fraudlens.llm.labelled import held_out
from fraudlens.llm.language_id import identify_languages
from fraudlens.llm.license_scan import scan_licenses
from fraudlens.llm.quality_classifier import quality_scores
from fraudlens.llm.source_mixing import mix_sources
from fraudlens.llm.suffix_tree import text_likelihoods
from fraudlens.llm.token_counts import token_counts
from fraudlens.llm.toxicity import toxicity_scores
from fraudlens.llm.vector_search import nearest_vectors
from fraudlens.llm.warc_archive import archived_payloads, read_warc, write_warc
from fraudlens.llm.whitening import fit_whitening, whiten
from fraudlens.session import fresh_path, work_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document, with a cache of counts for each document folder."""
    folder = hashlib.sha256(base_dir.encode()).hexdigest()[:16]
    return token_counts(
        _table(spark, base_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        work_path(spark, "token_counts", folder),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    mixed = mix_sources(_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_vectors(_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licenses(_table(spark, base_dir, "documents"))


def _with_held_out(scored: DataFrame, kept: Column) -> DataFrame:
    return scored.select("doc_id", kept.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    kept = held_out(3, 1)
    labels = _table(spark, base_dir, "labels").where(~kept)
    return _with_held_out(quality_scores(_table(spark, base_dir, "documents"), labels), kept)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place of each overlap."""
    return benchmark_overlaps(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return text_likelihoods(_table(spark, base_dir, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 10 = 0")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    kept = held_out(5, 0)
    labels = _table(spark, base_dir, "labels").where(~kept)
    return _with_held_out(toxicity_scores(_table(spark, base_dir, "documents"), labels), kept)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    found = similar_texts(_table(spark, base_dir, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the tagged ones."""
    kept = held_out(5, 0)
    docs = _table(spark, base_dir, "documents")
    return _with_held_out(identify_languages(docs, docs.where(~kept).select("doc_id", "lang")), kept)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from compressed WARC files that hold each distinct payload once."""
    folder = fresh_path(spark, "warc")
    write_warc(_table(spark, base_dir, "pages"), folder, compression="gzip")
    return archived_payloads(read_warc(spark, folder))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most, one row for each."""
    vectors = _table(spark, base_dir, "embeddings")
    model = fit_whitening(vectors)
    shares = [] if model is None else model.explained.tolist()
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(0 if model is None else model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(0.0 if model is None else model.identity_error).alias("identity_error"),
    )
