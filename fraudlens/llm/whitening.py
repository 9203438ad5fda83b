"""Whitening of embeddings from exact integer statistics.

Entries are turned into integers on a fixed grid, so that sums do not depend on the order in which tasks add
them. Each task splits the entries of a dimension into bits and packs every bit, over 64 rows, into one
word. Two dimensions' cross-product is then a sum over pairs of such bit planes: the number of ones
in their AND, weighted by both bits. Sums from all tasks are added up exactly and centred while still
integers; only the finished covariance becomes floating-point numbers, for its eigenvectors.

What tasks send on and the session's host holds grows with the square of the number of dimensions, not with rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Steps of the integer grid per unit, and what is added to keep usual entries positive.
GRID, SHIFT = 1024, 100_000
#: Rows that a task splits into bits at once (8 bytes an entry), and words compared at once.
_ROWS, _WORDS = 1 << 15, 128
#: Sums leave the tasks in parts of this many bits, which Spark adds up as 64-bit numbers.
_PART_BITS, _PARTS = 40, 4
_MOST = 2**61


@dataclass(frozen=True)
class Whitening:
    """``sums`` are each dimension's sum over ``n`` rows, ``components`` unit columns by falling ``variances``.

    ``explained`` is each component's share of the whole variance, and ``identity_error`` how far the covariance of the
    whitened rows is from the identity, at most.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` without rows whose vector is null or empty or holds null or non-finite entries."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def _on_grid(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, integer matrix) for every vector length in an Arrow list column."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        entries = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)
        yield rows, np.clip(np.floor(entries * GRID) + SHIFT, -_MOST, _MOST).astype(np.int64)


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the columns of ``x`` and of the products of each two columns, as Python integers of any size."""
    rows, dims = x.shape
    least = x.min(axis=0)
    above = np.zeros((dims, -(-rows // 64) * 64), np.uint64)
    above[:, :rows] = (x - least).T
    width = max(1, int(above.max()).bit_length())
    planes = np.stack([np.packbits((above >> np.uint64(b)).astype(np.uint8) & 1, axis=1).view(np.uint64) for b in range(width)], axis=1)
    planes = planes.reshape(dims * width, -1)
    used = np.flatnonzero(planes.any(axis=1))
    planes, dim, bit = planes[used], used // width, used % width
    ones = np.zeros((len(used), len(used)), np.int64)
    for at in range(0, planes.shape[1], _WORDS):
        words = np.ascontiguousarray(planes[:, at : at + _WORDS])
        for k in range(len(used)):
            ones[k, k:] += np.bitwise_count(words[k] & words[k:]).sum(axis=1, dtype=np.int64)
    ones = ones + np.triu(ones, 1).T
    # Pairs of planes with the same weight are added up before they leave 64 bits.
    cell = (dim[:, None] * dims + dim) * 2 * width + bit[:, None] + bit
    by_weight = np.bincount(cell.ravel(), ones.ravel(), dims * dims * 2 * width).astype(np.int64).reshape(dims, dims, -1)
    weights = np.array([1 << b for b in range(2 * width)], object)
    products = by_weight.astype(object) @ weights
    sums = np.zeros(dims, object)
    np.add.at(sums, dim, np.diag(ones).astype(object) * weights[bit])
    least = least.astype(object)
    products = products + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)
    return sums + rows * least, products


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector length the count, sums and cross-products of the task's rows, in parts of ``_PART_BITS`` bits."""
    totals: dict[int, np.ndarray] = {}
    held: dict[int, list[np.ndarray]] = defaultdict(list)

    def add(length: int) -> None:
        x = np.concatenate(held.pop(length))
        sums, products = cross_products(x)
        totals[length] = totals.get(length, 0) + np.concatenate([[len(x)], sums, products[np.triu_indices(length)]])

    for batch in batches:
        for _, x in _on_grid(batch.column(0)):
            for at in range(0, len(x), _ROWS):
                held[x.shape[1]].append(x[at : at + _ROWS])
                if sum(map(len, held[x.shape[1]])) >= _ROWS:
                    add(x.shape[1])
    for length in list(held):
        add(length)
    for length, values in totals.items():
        for part in range(_PARTS):
            rest = values >> (_PART_BITS * part)
            rest = rest & ((1 << _PART_BITS) - 1) if part < _PARTS - 1 else rest
            yield pa.record_batch({
                "length": pa.array(np.full(len(values), length), pa.int32()), "cell": pa.array(np.arange(len(values)), pa.int32()),
                "part": pa.array(np.full(len(values), part), pa.int32()), "value": pa.array(rest.astype(np.int64)),
            })


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """The whitening of all usable vectors: up to ``components`` directions of most variance; None without vectors.

    If vectors differ in length, the most frequent length counts (of equally frequent ones the longest).
    """
    entries = _usable(vectors, column).select(F.col(column).cast("array<double>").alias("x"))
    parts = entries.mapInArrow(_sum_up, "length int, cell int, part int, value long")
    found: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for row in parts.groupBy("length", "cell", "part").agg(F.sum("value").alias("value")).collect():
        found[row["length"]][row["cell"]] += row["value"] << (_PART_BITS * row["part"])
    if not found:
        return None
    dims = max(found, key=lambda length: (found[length][0], length))
    totals = [found[dims][cell] for cell in range(len(found[dims]))]
    n, sums = totals[0], np.array(totals[1 : dims + 1], object)
    products = np.zeros((dims, dims), object)
    products[np.triu_indices(dims)] = totals[dims + 1 :]
    products = products + np.triu(products, 1).T
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in row] for row in centred], float)

    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    variances, directions = np.maximum(values[order], 0), directions[:, order]
    whole = float(np.trace(covariance))
    varies = variances > 1e-12 * whole
    scaled = directions[:, varies] / np.sqrt(variances[varies])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(int(varies.sum()))).max(initial=0.0)
    return Whitening(n, sums, directions, np.where(varies, variances, 0), variances / (whole or 1.0), float(error))


def _project(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    """Each fitting vector's exact distance from the mean and its whitened entries, after the other columns."""
    scale = np.divide(1, np.sqrt(model.variances), where=model.variances > 0, out=np.zeros(len(model.variances)))
    for batch in batches:
        for rows, x in _on_grid(batch.column(batch.num_columns - 1)):
            if x.shape[1] != len(model.sums):
                continue
            most = (int(np.abs(x).max()) * model.n + max(map(abs, model.sums))) ** 2 * x.shape[1]
            kind = np.int64 if most < 2**63 else object
            away = x.astype(kind) * model.n - model.sums.astype(kind)
            deviation = [value if value < 2**63 else None for value in (away * away).sum(axis=1).tolist()]
            white = (away / model.n).astype(float) @ model.components * scale
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, white.size + 1, white.shape[1]), pa.int32()), pa.array(white.ravel()))
            kept = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*kept.columns[:-1], pa.array(deviation, pa.int64()), lists], [*kept.schema.names[:-1], "deviation", "whitened"])


def whiten(vectors: DataFrame, model: Whitening | None, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id_column, deviation, whitened`` for every usable vector of the model's length.

    ``whitened`` is an array with an entry per component; along a component without any variance it is 0.
    ``deviation`` sums ``(n * x - sums)`` squared over the dimensions, exactly; null if that is 2**63 or more. Ids may be
    null or repeat, and other columns are ignored. Without a model (no usable vectors) there are no rows.
    """
    rows = _usable(vectors, column).select(id_column, F.col(column).cast("array<double>").alias("x"))
    schema = rows.select(id_column).schema.add("deviation", "long").add("whitened", ArrayType(DoubleType()))
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return rows.mapInArrow(lambda batches: _project(batches, model), schema)
