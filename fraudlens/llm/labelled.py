"""Training rows for the text classifiers: a bounded, repeatable sample of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for testing: crc32 of its id as text falls into ``part`` of ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def sample_per_label(docs: DataFrame, labels: DataFrame, label: str, most: int, chars: int) -> list:
    """(label, text) rows of at most ``most`` documents per label value, drawn by a hash of the id.

    ``labels`` holds ``doc_id`` and the ``label`` column; null labels are ignored. Longer texts are cut to
    ``chars`` characters. The sample only serves to fit a model, and its size bounds what reaches the
    session host. The drawn ids, as few, are broadcast, so no text is shuffled.
    """
    draw = F.xxhash64(F.lit(5), "doc_id")
    # Of a class with many labels only those with small numbers meet to be ranked, about twice as many as are drawn.
    share = F.least(F.lit(1.0), 2.0 * most / F.col("count"))
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    known = known.join(F.broadcast(known.groupBy("label").count()), "label").where(draw.cast("double") <= -(2.0**63) + 2.0**64 * share)
    place = F.row_number().over(Window.partitionBy("label").orderBy(draw, "doc_id"))
    drawn = known.withColumn("place", place).where(F.col("place") <= most).select("doc_id", "label").dropDuplicates(["doc_id"])
    wanted = drawn.count()
    texts = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(drawn), "doc_id")
    rows = texts.select("doc_id", "label", F.substring("text", 1, chars).alias("text")).limit(2 * wanted).collect()
    return sorted(rows, key=lambda r: (str(r["label"]), r["doc_id"], r["text"]))
