"""Merging transactions that were imported more than once into one complete row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_dir

# Columns that identify a transaction when all of them are known.
IDENTITY = ("device_id", "merchant_id", "amount", "local_timestamp")
#: Repeated transactions (8 bytes each) that every task may get a list of.
BROADCAST_ROWS = 1_000_000


def merge_repeated_transactions(txns: DataFrame, identity: tuple[str, ...] = IDENTITY, key: str = "txn_id") -> DataFrame:
    """One row per transaction with the columns of ``txns`` and ``copies``, the number of rows merged.

    Rows equal in every ``identity`` column are the same transaction; a row with a NULL in one of them
    stands alone (grouped by its own key). The merged row has the smallest key, and every other column
    takes its value from the smallest key that has one, so gaps are filled and contradictions settled in
    the same way whatever the order of the rows.

    Most transactions were imported once. A 64-bit hash of what identifies them is counted first, and only rows whose
    hash occurs again are grouped; all others are passed on as they are. If more transactions are
    repeated than tasks may get a list of, all rows are grouped.
    """
    checkpoint_dir(txns.sparkSession)
    unknown = F.lit(False)
    for c in identity:
        unknown = unknown | F.col(c).isNull()
    rows = txns.withColumn("__alone", F.when(unknown, F.col(key)))
    hashed = rows.withColumn("__hash", F.xxhash64(*identity, "__alone"))
    repeated = hashed.groupBy("__hash").count().where("count > 1").select("__hash").checkpoint(eager=True)
    if repeated.count() > BROADCAST_ROWS:
        return _merged(rows, identity, key).select(*txns.columns, "copies")
    once = hashed.join(F.broadcast(repeated), "__hash", "left_anti").withColumn("copies", F.lit(1).cast("long"))
    again = _merged(hashed.join(F.broadcast(repeated), "__hash", "left_semi").drop("__hash"), identity, key)
    return once.select(*txns.columns, "copies").unionByName(again.select(*txns.columns, "copies"))


def _merged(rows: DataFrame, identity: tuple[str, ...], key: str) -> DataFrame:
    """Rows equal in ``identity`` and ``__alone`` merged into one.

    Copies merge on the map side first, so a transaction imported very often stays one row per task in the shuffle.
    """
    return rows.groupBy(*identity, "__alone").agg(
        F.min(key).alias(key),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col(key))).alias(c) for c in rows.columns if c not in (*identity, "__alone", key)],
        F.count(F.lit(1)).alias("copies"),
    )
