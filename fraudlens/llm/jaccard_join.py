"""Exact Jaccard join of texts on word shingles, through a token-group matrix.

Every text is a set of hashed word shingles; two texts link when their sets overlap enough. The join
returns each text's connected component and number of links, without listing all pairs of a group of copies:

1. Texts with equal sets are one class, represented by its smallest id.
2. Similar classes are partitioned into groups: classes that share a min-hash are compared with one
   centre, the class whose shingles are the most common, and those that link to it join its group.
3. The token-group matrix holds, per shingle, the groups whose members have it. A class that links
   into another group shares one of its few rarest shingles with that group's union, at a
   position that leaves room for enough overlap. Only where the matrix shows that are the
   group's members opened and compared.

4. Links inside a group are counted by comparing its classes block by block, so a task emits one count per
   class and never a list of pairs. A class counts with all its texts.

Step 3 finds every link that step 2 left between groups, so components and link counts are exact. Shingles are
ordered rare first by counts over all documents, which keeps passages that many documents share out
of the matrix. Sets are compared where the texts meet: texts travel, since they are smaller than their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import lower_bytes, mix_bits, shingle_hashes, text_blocks, word_bounds, word_hashes
from fraudlens.operators.graph import star_forest
from fraudlens.session import checkpoint_dir

#: Counters that rank shingles from rare to common, and the pieces in which they are summed.
COUNTERS, PIECES = 1 << 22, 64
#: Min-hashes by which similar classes are grouped.
MIN_HASHES = 3
#: Members compared with one copy of a centre in one task, on average.
MEMBERS_TOGETHER = 500
#: Classes of a group in one block, on average; a task compares two blocks.
BLOCK_CLASSES = 200
#: Shingles compared at once in a pair of blocks.
_SHINGLES_TOGETHER = 4096
#: Wanted texts (24 bytes each) that may be broadcast to find them; more are found by shuffling.
BROADCAST_ROWS = 1_000_000
_SHINGLED = "doc_id long, n long, set_key binary, common double, hashes array<long>, rare array<long>"


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    data = lower_bytes(data)
    starts, ends, first = word_bounds(data, offsets)
    return shingle_hashes(word_hashes(data, starts, ends), first, width)


def _count(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Documents per counter, summed over the task, as compressed pieces."""
    counts = np.zeros(COUNTERS, np.uint32)
    for _, data, offsets in text_blocks(batches):
        sets = _sets(data, offsets, width)
        counts += np.bincount(np.concatenate(sets).astype(np.int64) & (COUNTERS - 1), minlength=COUNTERS).astype(np.uint32)
    if counts.any():
        pieces = [pa.compress(p.tobytes(), codec="zstd", asbytes=True) for p in np.split(counts, PIECES)]
        yield pa.record_batch({"piece": pa.array(range(PIECES), pa.int32()), "counts": pa.array(pieces, pa.binary())})


def _ranks(docs: DataFrame, width: int) -> np.ndarray:
    """log2 of each counter's number of documents; ``COUNTERS`` bytes, whatever the corpus holds."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, packed in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
                size = COUNTERS // PIECES
                own = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint32)
                sums[piece] = sums.get(piece, np.zeros(size, np.uint64)) + own
        for piece, total in sums.items():
            levels = np.ceil(2 * np.log2(total + 1.0)).astype(np.uint8)
            yield pa.record_batch({"piece": pa.array([piece], pa.int32()), "counts": pa.array([levels.tobytes()], pa.binary())})

    schema = "piece int, counts binary"
    rows = docs.select("text").mapInArrow(lambda b: _count(b, width), schema).repartition(PIECES, "piece").mapInArrow(add, schema)
    ranks = np.zeros((PIECES, COUNTERS // PIECES), np.uint8)
    for row in rows.collect():
        ranks[row["piece"]] = np.frombuffer(row["counts"], np.uint8)
    return ranks.reshape(-1)


def _describe(batches: Iterator[pa.RecordBatch], ranks: np.ndarray, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Per document: set size and key, min-hashes, and the rarest shingles of which a linked text must share one."""
    for rows, data, offsets in text_blocks(batches):
        out: dict[str, list] = {"n": [], "set_key": [], "common": [], "hashes": [], "rare": []}
        for own in _sets(data, offsets, width):
            level = ranks[(own & np.uint64(COUNTERS - 1)).astype(np.int64)]
            # The order of shingles is this key's: rarity first, the hash's other bits next.
            order = np.sort((level.astype(np.uint64) << np.uint64(55)) | (own >> np.uint64(9)))
            spare = len(own) - -(-percent * len(own) // 100) + 1
            out["n"].append(len(own))
            out["set_key"].append(own.sum().tobytes() + mix_bits(own).sum().tobytes())
            out["common"].append(float(level.mean()) if len(own) else 0.0)
            salted = [mix_bits(own ^ np.uint64(0x51ED27 * (k + 1))) for k in range(MIN_HASHES)]
            out["hashes"].append([int(s.min().view(np.int64)) for s in salted] if len(own) else [])
            out["rare"].append(order[:spare].view(np.int64) if len(own) else [])
        yield pa.record_batch({
            "doc_id": rows.column("doc_id").cast(pa.int64()), "n": pa.array(out["n"], pa.int64()),
            "set_key": pa.array(out["set_key"], pa.binary()), "common": pa.array(out["common"], pa.float64()),
            "hashes": pa.array(out["hashes"], pa.list_(pa.int64())), "rare": pa.array(out["rare"], pa.list_(pa.int64())),
        })


def _compare(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare members with their centre; a centre's row comes right before its members'."""
    centre, known = None, np.zeros(0, np.uint64)
    for rows, data, offsets in text_blocks(batches):
        links: list[tuple[int, int]] = []
        sets = _sets(data, offsets, width)
        for own, at, doc in zip(sets, rows.column("centre").to_pylist(), rows.column("doc_id").to_pylist()):
            if at == doc:
                centre, known = at, own
            elif at == centre:
                both = len(np.intersect1d(own, known, assume_unique=True))
                if both and 100 * both >= percent * (len(own) + len(known) - both):
                    links.append((at, doc))
        yield pa.record_batch({name: pa.array([x[k] for x in links], pa.int64()) for k, name in enumerate(("centre", "doc_id"))})


def _links_each(sets: list[np.ndarray], texts: np.ndarray, second: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the ``texts`` of the sets it links with; if some are of the ``second`` block, only of the other block's."""
    sizes = np.array([len(own) for own in sets])
    tokens, inverse, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several sets can be common to two.
    column = np.where(seen > 1, np.cumsum(seen > 1) - 1, -1)[inverse]
    row = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)))
    for start in range(0, int((seen > 1).sum()), _SHINGLES_TOGETHER):
        a, b = np.searchsorted(column, [start, start + _SHINGLES_TOGETHER])
        has = np.zeros((len(sets), min(_SHINGLES_TOGETHER, int(column[-1]) + 1 - start)), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        both += has @ has.T
    linked = (both > 0) & (100 * both >= percent * (sizes[:, None] + sizes - both))
    np.fill_diagonal(linked, False)
    if second.any():
        linked &= second[:, None] != second
    return linked @ texts


def _count_links(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each class within a pair of blocks, whose rows come one after another, sorted by id."""
    current, held = None, []

    def counted() -> pa.RecordBatch:
        ids, sets, texts, second = zip(*held)
        links = _links_each(list(sets), np.array(texts), np.array(second), percent)
        return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "links": pa.array(links, pa.int64())})

    for rows, data, offsets in text_blocks(batches):
        columns = [rows.column(c).to_pylist() for c in ("group", "low", "high", "doc_id", "texts", "second")]
        for own, group, low, high, doc, texts, second in zip(_sets(data, offsets, width), *columns):
            if (group, low, high) != current:
                if len(held) > 1:
                    yield counted()
                current, held = (group, low, high), []
            if not held or held[-1][0] != doc:  # repeated rows count once
                held.append((doc, own, texts, second))
    if len(held) > 1:
        yield counted()


def _links_within(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, links`` inside each group; ``members`` has ``group, doc_id, texts``, with the size of the class in ``texts``."""
    blocks = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_CLASSES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block")
    dealt = members.join(blocks, "group").select("group", "doc_id", "texts", block, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("group", "doc_id", "texts", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         (F.col("block") > F.col("other")).alias("second")).checkpoint(eager=True)
    dealt = F.broadcast(dealt) if dealt.count() <= BROADCAST_ROWS else dealt
    met = docs.select("doc_id", "text").join(dealt, "doc_id").repartition("group", "low", "high")
    met = met.sortWithinPartitions("group", "low", "high", "doc_id").select("group", "low", "high", "doc_id", "texts", "second", "text")
    return met.mapInArrow(lambda b: _count_links(b, width, percent), "doc_id long, links long")


def _linked(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The (``centre``, ``doc_id``) pairs whose texts link; a centre with many members is dealt to several tasks."""
    parts = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_TOGETHER).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    members = pairs.join(parts, "centre").select("centre", part, "doc_id")
    centres = parts.select("centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("centre").alias("doc_id"))
    wanted = members.unionByName(centres).checkpoint(eager=True)
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    texts = texts.withColumn("order", (F.col("doc_id") != F.col("centre")).cast("int"))
    met = texts.repartition("centre", "part").sortWithinPartitions("centre", "part", "order")
    return met.select("centre", "doc_id", "text").mapInArrow(lambda b: _compare(b, width, percent), "centre long, doc_id long")


def _as_links(linked: DataFrame) -> DataFrame:
    return linked.select(F.greatest("centre", "doc_id").alias("hi"), F.least("centre", "doc_id").alias("lo"))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs`` (``doc_id`` an integer, ``text``).

    Texts link when the intersection of their sets of ``width``-word shingles is at least ``percent`` percent
    of the union; ``component_id`` is the smallest id reachable by links, the own one included, and
    ``n_links`` the number of other documents linked directly (left out without ``count_links``). A text
    with fewer words is one shingle as a whole. Null texts and texts without words have no
    shingles and link with nothing. Rows without an id keep a null component and count. Repeated rows of an id
    count as one document, whose component is that of its texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranks = spark.sparkContext.broadcast(_ranks(docs, width))
    described = docs.mapInArrow(lambda b: _describe(b, ranks.value, width, percent), _SHINGLED).checkpoint(eager=True)
    filled = described.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
    classes = filled.select("set_key", "n", "doc_id").distinct().groupBy("set_key", "n").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("texts"))
    first = filled.join(classes.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint(eager=True)

    # Partition similar classes: one centre per min-hash, the class with the most common shingles.
    hashed = first.select("doc_id", "n", "common", F.posexplode("hashes").alias("k", "hash"))
    best = F.max(F.struct("common", (-F.col("doc_id")).alias("early"), "n")).alias("best")
    centres = hashed.groupBy("k", "hash").agg(best, F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    near = hashed.join(centres, ["k", "hash"]).select(
        (-F.col("best.early")).alias("centre"), "doc_id", F.least("n", "best.n").alias("low"), F.greatest("n", "best.n").alias("high")
    )
    near = near.where((F.col("centre") != F.col("doc_id")) & (100 * F.col("low") >= percent * F.col("high")))
    links = _as_links(_linked(docs, near.select("centre", "doc_id").distinct(), width, percent)).checkpoint(eager=True)
    groups = star_forest(links).select(F.col("hi").alias("doc_id"), F.col("lo").alias("group"))

    # The matrix: for each of the rarest shingles, the groups that have it, with their members' bounds.
    held = first.join(groups, "doc_id", "left").select(
        "doc_id", "n", F.coalesce("group", "doc_id").alias("group"), F.posexplode("rare").alias("at", "token")
    )
    matrix = held.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    shared = held.join(matrix.select("token"), "token", "left_semi").withColumn("rest", F.col("n") - F.col("at"))
    shared = shared.checkpoint(eager=True)
    unions = shared.groupBy("token", "group").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("room")
    )
    asks, has = shared.alias("q"), unions.alias("g")
    room = F.least("q.rest", "g.room") * (100 + percent) >= percent * (F.col("q.n") + F.greatest("g.least", F.ceil(F.col("q.n") * percent / 100)))
    fits = (100 * F.col("g.most") >= percent * F.col("q.n")) & (100 * F.col("q.n") >= percent * F.col("g.least"))
    open_groups = asks.join(has, (F.col("q.token") == F.col("g.token")) & (F.col("q.group") < F.col("g.group")) & fits & room)
    opened = open_groups.select("q.token", "q.doc_id", "q.n", "q.rest", F.col("g.group").alias("group"))
    enough = F.least("o.rest", "m.rest") * (100 + percent) >= percent * (F.col("o.n") + F.col("m.n"))
    pairs = opened.alias("o").join(
        shared.alias("m"), (F.col("o.token") == F.col("m.token")) & (F.col("o.group") == F.col("m.group")) & enough
    ).select(F.col("o.doc_id").alias("centre"), F.col("m.doc_id").alias("doc_id")).distinct().checkpoint(eager=True)
    across = _as_links(_linked(docs, pairs, width, percent)).distinct().checkpoint(eager=True)
    stars = star_forest(links.unionByName(across)).select(F.col("hi").alias("first"), F.col("lo").alias("component"))

    named = classes.join(stars, classes["doc_id"] == stars["first"], "left").select(
        "set_key", "n", "doc_id", "texts", F.coalesce("component", "doc_id").alias("component")
    )
    if count_links:
        sizes = classes.select("doc_id", "texts")
        members = groups.unionByName(groups.select(F.col("group").alias("doc_id"), "group").distinct()).join(sizes, "doc_id")
        ways = across.select(F.col("hi").alias("to"), F.col("lo").alias("doc_id")).unionByName(
            across.select(F.col("lo").alias("to"), F.col("hi").alias("doc_id")))
        ways = ways.join(sizes, "doc_id").select(F.col("to").alias("doc_id"), F.col("texts").alias("links"))
        links = _links_within(docs, members, width, percent).unionByName(ways).groupBy("doc_id").agg(F.sum("links").alias("links"))
        named = named.join(links, "doc_id", "left").withColumn("links", F.col("texts") - 1 + F.coalesce("links", F.lit(0)))
    rows = described.select("doc_id", "n", "set_key").join(named.drop("doc_id", "texts"), ["set_key", "n"], "left")
    has_id = F.col("doc_id").isNotNull()
    counts = [F.when(has_id, F.coalesce("links", F.lit(0))).alias("n_links")] if count_links else []
    component = F.when(has_id, F.coalesce("component", "doc_id")).alias("component_id")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component, *counts)


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document per component of similar texts: the one with the smallest id; rows without an id stay.

    Rows that repeat both an id and its text count once. Different texts under one id all stay if that id does.
    """
    others = similar_texts(docs, width, percent, count_links=False).where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = repeated.checkpoint(eager=True)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
