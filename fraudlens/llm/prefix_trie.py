"""The trie of conversation prefixes: where conversations share their first turns, and what that saves.

Every distinct sequence of first turns is a node, named by a 128-bit digest of the digest before it and its last
turn. Tasks work on many conversations at once. They give each distinct node a slot of its own in a minimal
perfect hash table (:class:`NodeTable`), scatter what they count into flat arrays by slot, and sum
subtrees by adding each slot to its parent's slot, deepest nodes first.

One node's conversations can lie in any number of tasks, so tables are added up by digest. That is right for subtree sums
too, because a node's own value enters only once: with its smallest conversation, whose turns name all
nodes above. A task passes on one row per node however many conversations share it, and closes a table when it is full,
even within a long conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import mix_bits
from fraudlens.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
_ROOT = bytes(16)
#: Turns that one table holds, about 100 bytes each.
TABLE_TURNS = 500_000
#: Conversation ids that are joined to one text before hashing: 2 to this power.
_ID_BITS = 10


class NodeTable:
    """A minimal perfect hash of distinct 128-bit digests, given as rows of two 64-bit numbers.

    Each level keeps the digests that are alone at their place, and the next one takes the rest. Slots are the kept places in
    order, so ``n`` digests fill the slots 0 to ``n - 1``.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.zeros((0, 2), np.uint64)
        rest, used = digests, 0
        while len(rest):
            at = self._places(rest, len(self.levels), 2 * len(rest))
            alone = np.bincount(at, minlength=2 * len(rest)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            rest = rest[~alone[at]]
        by_slot = np.empty_like(digests)
        by_slot[self._find(digests)] = digests
        self.digests = by_slot

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix_bits(digests[:, 0] + mix_bits(digests[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _find(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(digests), np.int64), np.arange(len(digests))
        for level, (alone, slot) in enumerate(self.levels):
            at = self._places(digests[left], level, len(alone))
            slots[left[alone[at]]] = slot[at[alone[at]]]
            left = left[~alone[at]]
        return slots

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that the table does not hold."""
        slots = self._find(digests)
        return np.where((self.digests[slots] == digests).all(axis=1), slots, -1)


def _distinct(digests: np.ndarray) -> np.ndarray:
    ordered = digests[np.lexsort((digests[:, 1], digests[:, 0]))]
    return ordered[np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(axis=1)])]


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    """16-byte values as rows of two numbers; null is the root's digest."""
    return np.frombuffer(b"".join(column.fill_null(_ROOT).to_pylist()), np.uint64).reshape(-1, 2)


def _bytes(digests: np.ndarray) -> pa.Array:
    whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(digests), [None, pa.py_buffer(np.ascontiguousarray(digests))])
    return whole.cast(pa.binary())


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for the start and each turn of every conversation: its node, the node before it, and whether it ends there."""
    names = ["conv_id", "depth", "node", "parent", "words", "ends"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]

    def handed_on(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

    latest = None
    for batch in batches:
        rows = []
        for conversation, turn, words in zip(*(column.to_pylist() for column in batch.columns)):
            if latest is None or latest[0] != conversation:
                if latest:
                    rows.append((*latest, 1))
                latest = (conversation, 0, _ROOT, None, 0)
            if turn is not None:
                rows.append((*latest, 0))
                node = hashlib.blake2b(latest[2] + turn, digest_size=16).digest()
                latest = (conversation, latest[1] + 1, node, latest[2], words)
        yield handed_on(rows)
    if latest:
        yield handed_on([(*latest, 1)])


def _tables(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.Table]:
    """The task's rows in parts of about ``turns``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= turns:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _count(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    """Per node of a table: its smallest conversation, how many it has, and how many end there."""
    for rows in _tables(batches, turns):
        nodes = _numbers(rows["node"])
        table = NodeTable(_distinct(nodes))
        slots, size = table.slots(nodes), len(table.digests)
        smallest = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(smallest, slots, rows["conv_id"].to_numpy())
        row = np.zeros(size, np.int64)
        row[slots] = np.arange(len(slots))
        same = rows.select(["depth", "parent", "words"]).take(pa.array(row)).combine_chunks()
        yield pa.record_batch({
            "node": _bytes(table.digests), **{name: same[name].combine_chunks() for name in same.column_names}, "conv_id": pa.array(smallest),
            "n_convs": pa.array(np.bincount(slots, minlength=size)),
            "n_ends": pa.array(np.bincount(slots, rows["ends"].to_numpy(), size).astype(np.int64)),
        })


def _sum_subtrees(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    """Per node of a table: the leaves and savings in its subtree and its children, as far as rows here have them.

    Conversations come deepest turn first. Where a table closes within one, the node above the cut takes its sums to the
    next table.
    """
    names = ["leaves", "saved", "children"]
    cut, carried = np.zeros((0, 2), np.uint64), np.zeros((0, 3), np.int64)
    for rows in _tables(batches, turns):
        nodes, parents, depth = _numbers(rows["node"]), _numbers(rows["parent"]), rows["depth"].to_numpy()
        table = NodeTable(_distinct(np.concatenate([nodes, cut])))
        slots, size = table.slots(nodes), len(table.digests)
        sums = np.zeros((size, 3), np.int64)
        np.add.at(sums, slots, np.stack([rows["leaves"].to_numpy(), rows["saved"].to_numpy(), np.zeros(len(slots), np.int64)], axis=1))
        np.add.at(sums, table.slots(cut), carried)
        above, deep = np.zeros((size, 2), np.uint64), np.zeros(size, np.int64)
        above[slots], deep[slots] = parents, depth
        up = np.where(deep > 0, table.slots(above), -1)
        # A new node counts as a child where its own row is.
        own = np.zeros(size, np.int64)
        own[slots[rows["own"].to_numpy() > 0]] = 1
        missing = (deep > 0) & (up < 0)
        order = np.argsort(-deep, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(deep[order])) + 1):
            level = level[up[level] >= 0]
            passed_on = sums[level]
            passed_on[:, 2] = own[level]
            np.add.at(sums, up[level], passed_on)
        cut, carried = above[missing], sums[missing]
        carried[:, 2] = own[missing]
        some = sums.any(axis=1)
        yield pa.record_batch([_bytes(table.digests[some]), *[pa.array(sums[some, k]) for k in range(3)]], ["node", *names])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts in order, joined by commas, without holding more than a batch of them."""
    node, code = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            if name != node:
                if code:
                    done.append((node, code.hexdigest()))
                node, code = name, hashlib.sha256()
            else:
                code.update(b",")
            code.update(ids.as_buffer())
        yield pa.record_batch({"node": pa.array([x[0] for x in done], pa.binary()), "ends_sha256": pa.array([x[1] for x in done], pa.string())})
    if code:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": pa.array([code.hexdigest()])})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, table_turns: int = TABLE_TURNS) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn`` (null first), equal ones by a digest of role and text. Null roles and texts are
    empty, repeated rows are turns of their own, rows without a ``conv_id`` are left out, and other columns are ignored.
    ``conversations`` may name further ones without turns; they belong to the root. Without any conversation there are no nodes.

    ``node`` and ``parent`` are digests; ``conv_id`` and ``parent_conv_id`` the smallest conversation of each. ``n_convs``
    conversations start with the node's ``depth`` turns; ``n_children`` nodes are one turn longer, and ``n_leaves`` nodes
    of its subtree have none. ``saved_tokens`` adds up, over the subtree, the words of a node's last text for every
    conversation but one, ``ends_sha256`` hashes the ids of the conversations without further turns. ``table_turns`` changes
    memory, not results.
    """
    checkpoint_dir(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.char_length(role).cast("string"), role, text).cast("binary")))
    ids = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(ids, "turn", digest.alias("key"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in rows.dtypes[1:]]
        rows = rows.unionByName(conversations.select(ids, *nothing))
    rows = rows.where("conv_id is not null").repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "key").select("conv_id", "key", "words")
    steps = ordered.mapInArrow(_prefixes, "conv_id long, depth long, node binary, parent binary, words long, ends long").checkpoint(eager=True)

    nodes = steps.mapInArrow(
        lambda batches: _count(batches, table_turns),
        "node binary, depth long, parent binary, words long, conv_id long, n_convs long, n_ends long")
    nodes = nodes.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "parent", "words")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_ends")]).checkpoint(eager=True)

    # A node is a leaf if all its conversations end there. Its values stand with its smallest conversation.
    path = ["conv_id", "depth", "node", "parent"]
    values = nodes.select(*path, (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), F.lit(1).cast("long").alias("own"))
    paths = steps.select(*path, *[F.lit(0).cast("long").alias(c) for c in ("leaves", "saved", "own")])
    below = values.unionByName(paths).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    below = below.mapInArrow(lambda batches: _sum_subtrees(batches, table_turns), "node binary, leaves long, saved long, children long")
    below = below.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("leaves", "saved", "children")])

    last = steps.where("ends = 1").groupBy("node", F.shiftright("conv_id", _ID_BITS).alias("range"))
    last = last.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    last = last.repartition("node").sortWithinPartitions("node", "range").select("node", F.col("ids").cast("binary"))
    last = last.mapInArrow(_hash_ends, "node binary, ends_sha256 string")

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, "node", "left").join(last, "node", "left").join(above, "parent", "left").select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("children", F.lit(0)).alias("n_children"),
        F.coalesce("leaves", F.lit(0)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
