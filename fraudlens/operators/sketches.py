"""Bounded-memory approximate aggregates: quantiles, distinct counts and heavy hitters.

Each sketch is built per partition, merged map-side, and shuffled as a sketch rather than as
rows, so memory per task stays bounded however large a group is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.measures import half_up
from fraudlens.session import checkpoint_dir

# Rank accuracy of percentile_approx: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_amount_percentiles(txns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of amounts per payment channel and overall.

    The total is an aggregate of its own, so an empty table still has its row. percentile_approx
    keeps a Greenwald-Khanna summary per group whose returned value is an input value within
    n / accuracy ranks.
    """
    measures = [F.count("amount").alias("n"), F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("__q")]
    channels = txns.groupBy("payment_channel").agg(*measures).withColumn("scope", F.lit("channel"))
    total = txns.agg(*measures).select(
        F.lit(None).cast("string").alias("payment_channel"), "n", "__q", F.lit("all").alias("scope")
    )
    return channels.unionByName(total).select(
        "scope",
        "payment_channel",
        "n",
        F.col("__q")[0].cast("double").alias("approx_median"),
        F.col("__q")[1].cast("double").alias("approx_p95"),
    ).orderBy(F.col("scope").desc(), F.col("payment_channel").asc_nulls_first())


def approx_distinct_devices_by_merchant(txns: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact rows and a HyperLogLog estimate of distinct non-NULL devices per merchant.

    The sketch is the DataSketches HLL (``hll_sketch_agg``) with 2**lg_k registers: relative
    standard error about 1.04 / 2**(lg_k / 2), 0.8% at the default. It starts as a short list of
    hashed devices and turns into the fixed register array only once a merchant has many
    devices in a task, so the per-task partial sketch of a long-tail merchant costs a few bytes
    per device instead of the full register array; a hot merchant's sketch stays bounded by the
    register array however many rows it has. Partial sketches are merged across tasks after the
    shuffle.
    """
    out = txns.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.hll_sketch_agg("device_id", lg_k).alias("__sketch"),
    )
    return out.select("merchant_id", "txn_count", F.hll_sketch_estimate("__sketch").alias("approx_devices"))


def _misra_gries(column: str, k: int):
    """Per partition: a Misra-Gries summary of at most ``k`` counters, merged batch by batch.

    Each Arrow batch is counted exactly (vectorised) and merged into the summary with the
    mergeable-summary rule: add counters, then subtract the (k+1)-th largest and drop what is
    not positive. Every counter then under-counts by at most rows / (k + 1).
    """

    def run(batches):
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf[column].value_counts(dropna=True).astype("int64")
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = np.partition(summary.to_numpy(), len(summary) - k - 1)[len(summary) - k - 1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"item": summary.index.astype(str), "count": summary.to_numpy(dtype="int64")})
        out["kind"] = "item"
        total = pd.DataFrame({"item": [None], "count": [rows], "kind": ["total"]})
        yield pd.concat([out, total], ignore_index=True)

    return run


def approx_heavy_merchants(txns: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with approximate counts, in one pass.

    One pass over the table builds a Misra-Gries summary per partition (bounded by ``counters``);
    the summaries are summed per merchant, which under-counts any merchant by at most
    N / (counters + 1). Reporting estimates of at least (share - 1 / (counters + 1)) * N keeps
    every merchant at ``share`` or above. Only the small summaries are kept (checkpointed) for
    the final selection.
    """
    checkpoint_dir(txns.sparkSession)
    schema = T.StructType([
        T.StructField("item", T.StringType()), T.StructField("count", T.LongType()), T.StructField("kind", T.StringType()),
    ])
    summaries = txns.select("merchant_id").mapInPandas(_misra_gries("merchant_id", counters), schema).checkpoint(eager=True)
    n_rows = summaries.where(F.col("kind") == "total").agg(F.sum("count")).first()[0] or 0
    floor = (share - 1.0 / (counters + 1)) * n_rows
    merged = summaries.where(F.col("kind") == "item").groupBy("item").agg(F.sum("count").alias("approx_count"))
    out = merged.where((F.col("approx_count") >= F.lit(floor)) & (F.col("approx_count") > 0))
    return out.select(
        F.col("item").alias("merchant_id"),
        F.col("approx_count").cast("bigint").alias("approx_count"),
        half_up(F.col("approx_count") * F.lit(100), 0, F.lit(n_rows), 2).alias("share_pct"),
    ).orderBy(F.col("approx_count").desc(), "merchant_id")
