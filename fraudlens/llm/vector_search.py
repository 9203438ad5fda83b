"""Approximate nearest neighbours by cross-polytope hashing.

A few pseudo-random rotations (sign flips and fast Hadamard transforms) turn the unit vectors; each
rotation assigns a vector to the signed axis it is closest to. A query looks into the buckets of the
axes it is closest to itself (multiprobe), in every rotation's table, and its cosine with the
vectors found there is computed exactly.

Buckets are cut into blocks of bounded size on both sides, so a bucket that holds a third of all
vectors is many tasks. Of exact copies only as many take part as one answer can hold, and queries
with the same vector are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_dir

TABLES, PROBES = 8, 10
#: Vectors and queries of a bucket that meet in one task at most, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000
_HASHED = "key long, vec_id long, vector array<double>"


def signed_axes(vectors: np.ndarray, table: int, probes: int | None) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector after the table's rotation, nearest first; None: all."""
    rows, dims = vectors.shape
    width = 1 << max(0, dims - 1).bit_length()
    turned = np.zeros((rows, width))
    turned[:, :dims] = vectors
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        turned *= flip
        step = 1
        while step < width:
            halves = turned.reshape(rows, -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(rows, width)
            step *= 2
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _hash(batches: Iterator[pa.RecordBatch], tables: int, probes: int | None) -> Iterator[pa.RecordBatch]:
    """One row per table and probed bucket; vectors of different lengths never share a bucket."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for dims in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == dims))
            vectors = rows.column("vector").flatten().to_numpy().reshape(-1, dims)
            vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            for table in range(tables):
                axes = signed_axes(vectors, table, probes)
                for probe in range(axes.shape[1]):
                    key = ((int(dims) * tables + table) << 32) + axes[:, probe]
                    yield pa.record_batch({"key": pa.array(key, pa.int64()), "vec_id": rows.column("vec_id"), "vector": rows.column("vector")})


def _best_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, count: int) -> pd.DataFrame:
    """Each query's ``count`` nearest vectors of the block, ties to the smaller id."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query": [], "vec_id": [], "score": []}).astype({"query": "int64", "vec_id": "int64"})
    base, ids = np.stack(vectors["vector"].to_numpy()), vectors["vec_id"].to_numpy()
    base_norms = np.sqrt((base * base).sum(axis=1))
    out = []
    for start in range(0, len(queries), 200):
        part = queries.iloc[start : start + 200]
        asked = np.stack(part["vector"].to_numpy())
        norms = np.sqrt((asked * asked).sum(axis=1))
        rough = (asked @ base.T) / (norms[:, None] * base_norms)
        if rough.shape[1] > count:
            least = -np.partition(-rough, count - 1, axis=1)[:, count - 1 : count]
        else:
            least = np.full((len(part), 1), -2.0)
        row, column = np.nonzero(rough >= least - 1e-9)
        # Summed pair by pair, so that equal vectors get equal scores wherever they stand in the block.
        scores = (asked[row] * base[column]).sum(axis=1) / (norms[row] * base_norms[column])
        found = pd.DataFrame({"query": part["vec_id"].to_numpy()[row], "vec_id": ids[column], "score": scores})
        found = found.sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
        out.append(found.groupby("query").head(count))
    return pd.concat(out)


def _search(base: DataFrame, asked: DataFrame, count: int, tables: int, probes: int | None) -> DataFrame:
    """(``query, vec_id, score``): the ``count`` best of the vectors that share a probed bucket with a query."""
    vectors = base.mapInArrow(lambda b: _hash(b, tables, 1), _HASHED).checkpoint(eager=True)
    queries = asked.mapInArrow(lambda b: _hash(b, tables, probes), _HASHED).checkpoint(eager=True)

    # One row per bucket: into how many blocks its vectors and its queries are cut.
    def blocks(hashed: DataFrame, size: int, name: str) -> DataFrame:
        return hashed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    cuts = blocks(vectors, BLOCK_VECTORS, "v").join(blocks(queries, BLOCK_QUERIES, "q"), "key")

    def dealt(hashed: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(f"block_{own}")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"block_{other}")
        return hashed.join(cuts, "key").select("key", mine, each, "vec_id", "vector")

    keys = ["key", "block_v", "block_q"]
    found = dealt(queries, "q", "v").groupBy(*keys).cogroup(dealt(vectors, "v", "q").groupBy(*keys)).applyInPandas(
        lambda q, v: _best_in_block(q, v, count), "query long, vec_id long, score double"
    )
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= count).drop("place")


def nearest_vectors(
    embeddings: DataFrame, is_query: str, count: int = 5, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other rows found for every row where ``is_query`` holds.

    ``embeddings`` has ``vec_id`` and ``embedding``; nearness is the cosine in double precision,
    nearest first, ties to the smaller id. Vectors that are null, empty, all zero or hold a null or
    non-finite value take no part, nor do rows without an id; vectors are compared with those of
    their own length. A query with fewer than ``count`` others found gets fewer rows. A repeated id
    is a row like any other. Other columns are ignored; an empty table gives an empty result.
    """
    checkpoint_dir(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull()).select("vec_id", vector.alias("vector"), F.expr(is_query).alias("asks"))
    rows = rows.where(F.size("vector") > 0).where(usable)
    # Beyond the first count + 1 copies of a vector, none can be among the nearest of any query.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    base = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    asked = rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    with_size = ["vec_id", "vector", F.size("vector").alias("size")]
    base, asked = base.select(*with_size).checkpoint(eager=True), asked.select(*with_size).checkpoint(eager=True)
    found = _search(base, asked, count + 1, tables, probes).checkpoint(eager=True)
    # Queries whose buckets hold too few vectors look into all buckets of one table.
    full = found.groupBy("query").count().where(F.col("count") > count).select(F.col("query").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti").checkpoint(eager=True)
    if not short.isEmpty():
        rest = _search(base, short, count + 1, 1, None)
        found = found.join(short.select(F.col("vec_id").alias("query")), "query", "left_anti").unionByName(rest)
    # Hand the answers of each distinct vector to all rows that ask for it, leaving out the row itself.
    askers = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(
        asked.select("vector", F.col("vec_id").alias("query")), "vector"
    ).select("query_id", "query")
    others = askers.join(found, "query").where(F.col("query_id") != F.col("vec_id"))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return others.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )
