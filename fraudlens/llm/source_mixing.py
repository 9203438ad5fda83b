"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words; a document's fair share is the same fraction of its
source (its copy rate), rarely a whole number of copies. The whole part is taken outright. The
fractional parts are rounded together, not one by one: two documents trade mass (probability times
words) at random until one of them is all in or all out, and the other carries on. Every trade
keeps both the words taken and each document's chance, so a source misses its target by at most
half a document. As that can be a long one, a few short documents of each source make up for it.

The trades form a reduction tree: documents are hashed into small blocks within their source, each
block settles all but one document in one pass, and the left-over documents form the blocks of the
next level. A source holding a third of all rows is just more blocks. Everything is built from
DataFrame expressions, and the random numbers are hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_dir

#: Documents settled together in one block of the reduction tree, on average.
BLOCK_ROWS = 128
_WORDS = r"[^\x20\x09-\x0D]+"
_SETTLED = "array<struct<doc_id:{id},digest:bigint,size:bigint,up:int>>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """Targets per source from (``source``, ``source_size``): shares by weight, at most ``cap`` times the size.

    Sources take the weights in turn, in code-point order with null last. What a capped source
    cannot take is shared out again by weight. The table holds one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    rows = sizes.select("source", "source_size", "rows", weight.alias("weight"))
    rows = rows.withColumn("most", cap * F.col("source_size")).withColumn("fill", F.col("most") / F.col("weight"))
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # The level if exactly the sources before this one are capped; the true one is the highest that fits.
    level = (F.sum("source_size").over(everything) - spent) / open_weight
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", "rows", target.alias("target"))


def _uniform(*keys: Column | str) -> Column:
    """A repeatable number from 0 up to, not including, 1."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _settle(items: Column, id_type: str, seed: int) -> Column:
    """Trade mass along a block: ``held`` is the one document still open, ``done`` are the settled ones."""

    def settled(doc: Column, up: int) -> Column:
        return F.array(F.struct(doc["doc_id"], doc["digest"], doc["size"], F.lit(up).alias("up")))

    def with_mass(doc: Column, mass: Column) -> Column:
        return F.struct(doc["doc_id"], doc["digest"], doc["size"], mass.alias("mass"))

    def trade(state: Column, item: Column) -> Column:
        held = state["held"]
        move = F.struct(
            F.least(held["size"] - held["mass"], item["mass"]).alias("gain"),
            F.least(held["mass"], item["size"] - item["mass"]).alias("loss"),
            _uniform(F.lit(seed), held["digest"], item["digest"], held["mass"]).alias("draw"),
        )

        def moved(m: Column) -> Column:
            gains = m["draw"] * (m["gain"] + m["loss"]) < m["loss"]
            held_full = held["size"] - held["mass"] <= item["mass"]
            held_empty = held["mass"] <= item["size"] - item["mass"]
            settles_held = F.when(gains, held_full).otherwise(held_empty)
            rest = F.when(gains & held_full, with_mass(item, item["mass"] - m["gain"])).when(
                gains, with_mass(held, held["mass"] + m["gain"])
            ).when(held_empty, with_mass(item, item["mass"] + m["loss"])).otherwise(with_mass(held, held["mass"] - m["loss"]))
            out = F.when(settles_held & gains, settled(held, 1)).when(settles_held, settled(held, 0)).when(
                gains, settled(item, 0)
            ).otherwise(settled(item, 1))
            return F.struct(rest.alias("held"), F.concat(state["done"], out).alias("done"))

        return F.element_at(F.transform(F.array(move), moved), 1)

    start = F.struct(F.element_at(items, 1).alias("held"), F.array().cast(_SETTLED.format(id=id_type)).alias("done"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), start, trade)


def _round_together(open_docs: DataFrame, largest: int, id_type: str, seed: int) -> DataFrame:
    """(``doc_id, digest, size, source, up``): settle fractional documents, level by level."""
    out = None
    while True:
        blocks = F.ceil(F.col("open_rows") / BLOCK_ROWS)
        block = F.pmod(F.xxhash64(F.lit(seed + largest), "digest", "doc_id"), blocks)
        item = F.struct("doc_id", "digest", "size", "mass")
        state = (
            open_docs.groupBy("source", "open_rows", block.alias("block"))
            .agg(F.sort_array(F.collect_list(item)).alias("items"))
            .select("source", "open_rows", _settle(F.col("items"), id_type, seed).alias("state"))
            .checkpoint(eager=True)
        )
        done = state.select("source", F.inline("state.done"))
        out = done if out is None else out.unionByName(done)
        open_docs = state.select("source", F.ceil(F.col("open_rows") / BLOCK_ROWS).alias("open_rows"), "state.held.*")
        if largest <= BLOCK_ROWS:
            break
        largest = -(-largest // BLOCK_ROWS)
    last = 2 * F.col("mass") >= F.col("size")  # nothing is left to trade with: the nearer end
    return out.unionByName(open_docs.select("source", "doc_id", "digest", "size", last.cast("int").alias("up")))


def _level_out(settled: DataFrame, wanted: DataFrame, id_type: str, seed: int) -> DataFrame:
    """``settled`` with each source's words brought close to what was ``wanted`` (``of, open_rows, mass``).

    Rounding leaves up to half of a long document over. For each source about ``BLOCK_ROWS`` documents, longest first, are
    turned round wherever that brings its words nearer, so at most about half of a short one is left.
    """
    taken = settled.groupBy("source").agg(F.sum(F.col("up") * F.col("size")).alias("taken"))
    rest = wanted.join(taken, F.col("of").eqNullSafe(F.col("source"))).select("of", "open_rows", (F.col("mass") - F.col("taken")).alias("rest"))
    joined = settled.join(rest, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    is_tried = F.pmod(F.xxhash64(F.lit(seed), "digest", "doc_id"), F.ceil(F.col("open_rows") / BLOCK_ROWS)) == 0

    def turn(state: Column, doc: Column) -> Column:
        change = F.when(doc["up"] == 0, doc["size"]).otherwise(-doc["size"])
        is_nearer = F.abs(state["rest"] - change) < F.abs(state["rest"])
        up = F.when(is_nearer, 1 - doc["up"]).otherwise(doc["up"]).alias("up")
        return F.struct(
            (state["rest"] - F.when(is_nearer, change).otherwise(F.lit(0))).alias("rest"),
            F.concat(state["done"], F.array(F.struct(doc["doc_id"], doc["digest"], doc["size"], up))).alias("done"))

    docs = F.reverse(F.sort_array(F.collect_list(F.struct("size", "digest", "doc_id", "up"))))
    tried = joined.where(is_tried).groupBy("source", "rest").agg(docs.alias("docs"))
    start = F.struct(F.col("rest"), F.array().cast(_SETTLED.format(id=id_type)).alias("done"))
    turned = tried.select("source", F.aggregate("docs", start, turn)["done"].alias("done")).select("source", F.inline("done"))
    columns = ["source", "doc_id", "digest", "size", "up"]
    return turned.select(columns).unionByName(joined.where(~is_tried).select(columns))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` is the number of white-space separated words (null text: 0), ``target`` the words the
    mix should take from the document's source, ``copies`` how often it takes the document and
    ``taken`` the words that makes. The targets of all sources add up to all words. A null source
    is a source of its own. Documents without words take no part and get 0 copies. Repeated rows
    are rounded each on its own. An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", "source", F.regexp_count(text, F.lit(_WORDS)).cast("long").alias("size"), F.xxhash64(text).alias("digest")
    ).checkpoint(eager=True)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(totals, weights, cap).checkpoint(eager=True)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.select(F.col("source").alias("of"), rate.alias("rate"), F.col("rows").alias("open_rows"))
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    part = F.col("rate") - F.floor("rate")
    fractional = (part > 0) & (F.col("size") > 0)
    open_docs = rated.where(fractional).select(
        "source", "open_rows", "doc_id", "digest", "size", (part * F.col("size")).alias("mass")
    )
    largest = targets.agg(F.max("rows")).first()[0] or 0
    settled = _round_together(open_docs, largest, sized.schema["doc_id"].dataType.simpleString(), seed)
    wanted = open_docs.groupBy(F.col("source").alias("of"), "open_rows").agg(F.sum("mass").alias("mass"))
    settled = _level_out(settled, wanted, sized.schema["doc_id"].dataType.simpleString(), seed)
    whole = rated.where(~fractional).select("source", "doc_id", "digest", "size", F.lit(0).alias("up"))
    joined = settled.unionByName(whole).join(
        targets.withColumn("rate", rate).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    )
    copies = F.when(F.col("size") > 0, F.floor("rate") + F.col("up")).otherwise(F.lit(0)).cast("long")
    return joined.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
