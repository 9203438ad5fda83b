"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh a corpus.

Each stage takes ``(spark, docs, base_dir)`` and returns what it keeps of ``docs``, with the columns
of ``documents``; the last one adds to the documents of the mix their number of copies. ``run``
stores every stage's result as Parquet in the shared folder and reads it back for the next one, so a
lost executor repeats one stage at most.

Filters decide on texts, not on ids: rows with equal texts stay or go together, also if their id is null or used twice.
A null text counts as an empty one, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.benchmark_overlap import benchmark_overlaps
from fraudlens.llm.jaccard_join import one_per_group
from fraudlens.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from fraudlens.llm.source_mixing import mix_sources
from fraudlens.llm.toxicity import fit_toxicity, predict_toxicity
from fraudlens.session import checkpoint_dir, fresh_path

#: A text's language must be this much likelier than if all learned ones were equally likely.
LEAST_LIKELIHOOD = 1.1
#: Digests of rejected texts (about 60 bytes each) that may be broadcast.
BROADCAST_TEXTS = 1_000_000


def _digest() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def _by_text(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` under their digest in place of an id."""
    return docs.select(_digest().alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the texts whose digests are in ``rejected``."""
    checkpoint_dir(docs.sparkSession)
    rejected = rejected.select(F.col("doc_id").alias("rejected")).distinct().checkpoint(eager=True)
    if rejected.count() <= BROADCAST_TEXTS:
        rejected = F.broadcast(rejected)
    return docs.join(rejected, _digest() == F.col("rejected"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those that the language network finds in none of the languages it has learned.

    Without any tagged document only those without letters go.
    """
    network = fit_languages(docs, docs.select("doc_id", "lang"))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    languages = predict_languages(_by_text(docs), network)
    least = LEAST_LIKELIHOOD / len(network.languages) if len(network.languages) > 1 else 0.0
    is_unknown = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least)
    return _without(docs, languages.where(is_unknown))


def not_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier flags."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return _without(docs, predict_toxicity(_by_text(docs), fit_toxicity(docs, labels)).where("predicted = 1"))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id; documents without an id stay."""
    return one_per_group(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return _without(docs, benchmark_overlaps(_by_text(docs), spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")))


def weighted_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the source mix takes, with their words (``size``), their ``copies`` and the words these make (``taken``).

    Equal texts without an id become one row with all their copies.
    """
    keyed = docs.withColumn("digest", _digest())
    mix = mix_sources(keyed.select(F.struct("doc_id", "digest").alias("doc_id"), "source", "text")).where("copies > 0")
    mix = mix.groupBy("doc_id").agg(F.max("size").alias("size"), F.sum("copies").alias("copies"), F.sum("taken").alias("taken"))
    mix = mix.select(F.col("doc_id.doc_id").alias("taken_id"), F.col("doc_id.digest").alias("taken_digest"), "size", "copies", "taken")
    rows = keyed.where("doc_id is not null").unionByName(keyed.where("doc_id is null").dropDuplicates(["digest"]))
    is_taken = (F.col("digest") == F.col("taken_digest")) & F.col("doc_id").eqNullSafe(F.col("taken_id"))
    return rows.join(mix, is_taken).drop("digest", "taken_id", "taken_digest")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
