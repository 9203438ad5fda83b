"""Fraud rings: connected components of the device-merchant graph of fraudulent transactions.

Nodes are devices and merchants; each fraud row joins its device and merchant. Components are
found with alternating large-star and small-star steps over the edge table, all in DataFrames,
until each component is a star around its smallest device, whose id labels the component.

The edge table is checkpointed after every step so lineage stays short and a lost executor
recomputes at most one step. A hub merchant joined to many devices is a hot join key; adaptive
execution splits it (skew join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_dir


def fraud_edges(txns: DataFrame) -> DataFrame:
    """Distinct (device, merchant) pairs of fraud rows with their row counts and amounts."""
    fraud = txns.where((F.col("fraud") == 1) & F.col("device_id").isNotNull() & F.col("merchant_id").isNotNull())
    return fraud.groupBy("device_id", "merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node among itself and its neighbours."""
    smallest = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))
    joined = links.join(smallest, links["lo"] == smallest["node"], "left")
    # Edge (hi, lo): lo's larger neighbour hi moves to min(lo, lo's smaller neighbours).
    return joined.select("hi", F.coalesce(F.least("lo", "low"), F.col("lo")).alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))
    joined = links.join(smallest, links["hi"] == smallest["node"])
    moved = joined.select(
        F.explode(F.array(F.col("hi"), F.col("lo"))).alias("hi"), F.col("low").alias("lo")
    )
    return moved.where(F.col("hi") != F.col("lo")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """True when every leaf links to exactly one centre and no centre is also a leaf (one pass)."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("as_leaf"), F.lit(0).alias("as_centre")).unionByName(
        links.select(F.col("lo").alias("node"), F.lit(0).alias("as_leaf"), F.lit(1).alias("as_centre"))
    )
    per_node = ends.groupBy("node").agg(F.sum("as_leaf").alias("centres"), F.max("as_centre").alias("is_centre"))
    broken = per_node.where((F.col("centres") > 1) | ((F.col("centres") > 0) & (F.col("is_centre") == 1)))
    return broken.limit(1).count() == 0


def star_forest(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Turn links (``hi``, ``lo``; hi > lo) into stars: one row per node and its component's smallest node.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) take a number of rounds logarithmic in the component's size,
    whatever its diameter or node order. Each step is one grouped ``min`` (partially aggregated
    map-side), one join on a node and a ``distinct``; a hub node is a hot join key that adaptive
    execution splits. The links are checkpointed after every step, and the loop stops once every
    component is a star: each leaf links to one centre and no centre is a leaf. The smallest nodes
    themselves have no row. ``max_rounds`` only serves tests that count rounds.
    """
    checkpoint_dir(links.sparkSession)
    links = links.distinct().checkpoint(eager=True)
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        if _is_star_forest(links):
            break
        rounds += 1
        links = _large_star(links).checkpoint(eager=True)
        links = _small_star(links).checkpoint(eager=True)
    return links


def device_components(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(device_id, label): each device's component label, the smallest device id in the component.

    Nodes are tagged so that every device sorts before every merchant; each edge is kept as
    (larger node, smaller node).
    """
    links = star_forest(edges.select(
        F.concat(F.lit("m"), F.col("merchant_id")).alias("hi"), F.concat(F.lit("d"), F.col("device_id")).alias("lo")
    ), max_rounds)
    devices = edges.select("device_id").distinct()
    leaves = links.where(F.col("hi").startswith("d")).select(
        F.expr("substring(hi, 2)").alias("device_id"), F.expr("substring(lo, 2)").alias("label")
    )
    return devices.join(leaves, "device_id", "left").select("device_id", F.coalesce("label", "device_id").alias("label"))


def fraud_ring_components(txns: DataFrame, min_devices: int = 2) -> DataFrame:
    """One row per component with at least ``min_devices`` devices: id, sizes, fraud rows and amount."""
    checkpoint_dir(txns.sparkSession)
    edges = fraud_edges(txns).checkpoint(eager=True)
    labels = device_components(edges)
    labelled = edges.join(labels, "device_id")
    out = labelled.groupBy(F.col("label").alias("component_id")).agg(
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("merchant_id").alias("merchants"),
        F.sum("rows").alias("fraud_rows"),
        F.sum("amount").cast("double").alias("fraud_amount"),
    )
    return out.where(F.col("devices") >= min_devices)
