"""Benchmark decontamination by spaced-seed hashing.

A benchmark passage rarely leaks word for word: a few words change. Every position of a text is
hashed under a few fixed masks that look at five words and skip some between them, so a changed
word under a gap costs nothing. Hits of equal hashes line a benchmark item up with a document; the
overlap around the hit is then compared word by word. The masks are chosen so that any stretch of
``MIN_WORDS`` words of which at least 80% match (or a shorter item matching as well) is hit by one.

Short items can't be told from chance once words change, so items of five to seven words count only where they stand word
for word, and even shorter ones only where they are the whole text.

Documents stay where they are: the item hashes, and then the places they hit, are joined to them by
broadcast as long as there are at most ``BROADCAST_SEEDS`` of each, checked by counting. Beyond that
they are joined by shuffling, at first without the texts. Only verified overlaps are shuffled to be
merged per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.license_scan import WORD
from fraudlens.llm.text import ascii_lower
from fraudlens.session import checkpoint_dir

#: Word offsets that a hash looks at; the others are ignored.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
#: Words of an overlap that are compared, and the percentage of them that has to match.
MIN_WORDS, MIN_PERCENT = 13, 80
#: Items with fewer words have to stand unchanged; the masks see five of them at a time.
SHORTEST_CHANGED, MASK_WORDS = 8, 5
#: Item hashes, or places they hit (about 50 bytes each), that may be broadcast.
BROADCAST_SEEDS = 1_000_000


def _word_hashes(text: str) -> Column:
    return F.transform(F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _seeds(words: str, at: Column) -> Column:
    """The masks' hashes at a word position, as rows; words beyond the end are left out of a hash."""
    keys = [F.xxhash64(F.lit(k), *[F.get(words, at + F.lit(step)) for step in mask]) for k, mask in enumerate(MASKS)]
    return F.stack(F.lit(len(MASKS)), *keys)


def _places(words: str) -> Column:
    """Where hashes start: wherever five words follow, and once in a shorter text."""
    return F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - MASK_WORDS, F.lit(0))))


def _best_window(same: Column, width: Column) -> Column:
    """Most matches within ``width`` neighbouring words."""
    starts = F.sequence(F.lit(1), F.size(same) - width + 1)
    return F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(same, s, width), F.lit(0), lambda n, x: n + x)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """``doc_id, item_id, first_word, item_words, matched_words`` per document and benchmark item it holds.

    Only contaminated documents have rows. ``first_word`` is where the item starts in the document
    (below 0 if its beginning is cut off) and ``matched_words`` how many of its words stand in
    place. Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. Items
    with equal words count once, under their smallest id. Null and empty texts overlap nothing,
    repeated rows are merged by id, a null id is kept as such, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.select("item_id", _word_hashes("text").alias("item")).where(F.size("item") > 0)
    items = items.groupBy("item").agg(F.min("item_id").alias("item_id")).select(
        "item_id", "item", F.xxhash64("item").alias("item_key")
    )
    placed = items.select("item_key", "item", F.explode(_places("item")).alias("item_at"))
    seeds = placed.select("item_key", "item_at", _seeds("item", F.col("item_at")).alias("seed")).distinct()
    if seeds.count() <= broadcast_seeds:
        seeds, items = F.broadcast(seeds), F.broadcast(items)

    # First find where items line up with texts: only hashes and positions, never whole texts, meet the item hashes.
    text_key = F.xxhash64("doc_id", "text").alias("text_key")
    rows = docs.select(text_key, _word_hashes("text").alias("words"))
    # Outer, as a plain explode adds a filter that splits every text into words a second time.
    rows = rows.select("text_key", "words", F.explode_outer(_places("words")).alias("at")).where(F.col("at").isNotNull())
    rows = rows.select("text_key", "at", _seeds("words", F.col("at")).alias("seed"))
    hits = rows.join(seeds, "seed").select("text_key", "item_key", (F.col("at") - F.col("item_at")).alias("start"))
    hits = hits.distinct().checkpoint(eager=True)
    # Then compare words there. A text met by a colliding key just fails the comparison.
    hits = F.broadcast(hits) if hits.count() <= broadcast_seeds else hits
    lined_up = docs.select("doc_id", "text", text_key).join(hits, "text_key").join(items, "item_key")
    words = F.explode_outer(F.array(_word_hashes("text"))).alias("words")  # split once, however often it is used
    lined_up = lined_up.select("doc_id", "item_id", "item", "start", words)

    start = F.col("start")
    cut = F.greatest(-start, F.lit(0))
    shared = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("item") - cut)
    same = F.zip_with(shared, F.slice("item", cut + 1, F.size(shared)), lambda a, b: F.when(a == b, 1).otherwise(0))
    lined_up = lined_up.select("doc_id", "item_id", start.alias("first_word"), F.size("item").alias("item_words"), same.alias("same"), F.size("words").alias("text_words"))
    width = F.least(F.lit(MIN_WORDS), F.col("item_words"))
    percent = F.when(F.col("item_words") < SHORTEST_CHANGED, 100).otherwise(MIN_PERCENT)
    enough = F.when(F.size("same") >= width, 100 * _best_window(F.col("same"), width) >= percent * width)
    enough = enough & ((F.col("item_words") >= MASK_WORDS) | (F.col("text_words") == F.col("item_words")))
    matched = F.aggregate("same", F.lit(0), lambda n, x: n + x)
    found = lined_up.where(enough).select("doc_id", "item_id", "first_word", "item_words", matched.alias("matched_words"))
    best = F.max(F.struct("matched_words", (-F.col("first_word")).alias("early"), "item_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.early")).alias("first_word"), "best.item_words", "best.matched_words"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; rows without an id are kept."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
