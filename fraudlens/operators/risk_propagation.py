"""Fraud risk that spreads between devices and the merchants they pay, until it settles.

Each round is a join along the links between devices and merchants and a grouped mean in either direction. Links are counted once
per pair, and what spreads shrinks with every round, so the number of rounds depends on the wanted precision, not on
the size of the data. A merchant with very many devices is joined and averaged in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import checkpoint_dir

#: Parts of a merchant's links, each of which is joined by itself.
_PARTS = 8


def _received(links: DataFrame, risks: DataFrame, giver: list[str], taker: str, share: float) -> DataFrame:
    """``taker, received``: this share of the mean risk of each taker's givers, by shared rows."""
    mean = F.sum(F.col("n") * F.col("risk")) / F.sum("n")
    return links.join(risks.select(*giver, "risk"), giver).groupBy(taker).agg((share * mean).alias("received"))


def fraud_risk_propagation(txns: DataFrame, own_share: float = 0.5, precision: float = 5e-7) -> DataFrame:
    """``kind, id, txn_count, own_rate, risk`` of every device and merchant with labelled transactions.

    ``risk`` is the one solution in which everybody's risk is ``own_share`` of its own fraud rate and, for the rest, the mean
    risk of those it deals with; at most ``precision`` off.
    """
    if not 0 < own_share <= 1:
        raise ValueError("own_share must be above 0 and at most 1")
    checkpoint_dir(txns.sparkSession)
    used = txns.where(F.col("fraud").isin(0, 1) & F.col("device_id").isNotNull() & F.col("merchant_id").isNotNull())
    named = used.groupBy("device_id", "merchant_id").agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("frauds")).checkpoint(eager=True)

    def own(kind: str) -> DataFrame:
        rate = F.sum("frauds") / F.sum("n")
        rates = named.groupBy(f"{kind}_id").agg(rate.alias("own_rate"), F.sum("n").alias("txn_count"))
        return rates.withColumn(kind, F.monotonically_increasing_id()).checkpoint(eager=True)

    named_devices, named_merchants = own("device"), own("merchant")
    links = named.join(named_devices.select("device_id", "device"), "device_id").join(named_merchants.select("merchant_id", "merchant"), "merchant_id")
    # Both copies stay where the rounds need them, so that only risks are shuffled.
    places = int(txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_device = links.select("device", "merchant", "n").repartition(places, "device").persist()
    by_merchant = by_device.withColumn("part", F.pmod("device", F.lit(_PARTS))).repartition(places, "merchant", "part").persist()
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_PARTS - 1).cast("long"))).alias("part")
    devices, merchants = (t.select(k, "own_rate", "txn_count") for t, k in ((named_devices, "device"), (named_merchants, "merchant")))

    def to_merchants(risks: DataFrame) -> DataFrame:
        return _received(by_device, risks, ["device"], "merchant", 1 - own_share)

    def to_devices(risks: DataFrame) -> DataFrame:
        return _received(by_merchant, risks.select("*", every_part), ["merchant", "part"], "device", 1 - own_share)

    def merchant_risks(risks: DataFrame) -> DataFrame:
        return merchants.join(to_merchants(risks), "merchant").select("merchant", "txn_count", "own_rate", (own_share * F.col("own_rate") + F.col("received")).alias("risk"))

    def left(state: DataFrame) -> tuple[float, float]:
        """(sum of squares by rows, largest) of what the devices' risks still lack after one more round."""
        found = state.agg(F.sum(F.col("txn_count") * F.col("lacks") ** 2), F.max(F.abs("lacks"))).first()
        return found[0] or 0.0, found[1] or 0.0

    # A round there and back shrinks every difference to this share of it at most.
    kept = (1 - own_share) ** 2
    lacks = own_share * F.col("own_rate") + F.col("received") - F.col("own_rate")
    state = devices.join(to_devices(merchant_risks(devices.withColumn("risk", F.col("own_rate")))), "device")
    state = state.select("device", "txn_count", F.col("own_rate").alias("risk"), lacks.alias("lacks"), lacks.alias("step")).checkpoint(eager=True)
    squares, largest = left(state)
    # Conjugate gradients: each round's step is as long as brings the risks closest to the solution.
    while largest * kept / (1 - kept) > precision * (1 - own_share):
        back = to_devices(to_merchants(state.select("device", F.col("step").alias("risk"))).withColumnRenamed("received", "risk"))
        state = state.join(back, "device").withColumn("gains", F.col("step") - F.col("received")).drop("received").checkpoint(eager=True)
        length = squares / state.agg(F.sum(F.col("txn_count") * F.col("step") * F.col("gains"))).first()[0]
        state = state.select(
            "device", "txn_count", (F.col("risk") + length * F.col("step")).alias("risk"), (F.col("lacks") - length * F.col("gains")).alias("lacks"), "step")
        before, (squares, largest) = squares, left(state)
        state = state.withColumn("step", F.col("lacks") + squares / before * F.col("step"))
    lowest, highest = devices.select("own_rate").unionByName(merchants.select("own_rate")).agg(F.min("own_rate"), F.max("own_rate")).first()
    # A step may have gone slightly beyond the range of all rates, where no solution lies.
    risk = F.greatest(F.lit(lowest), F.least(F.lit(highest), F.col("risk") + F.col("lacks")))
    risks = devices.join(state.select("device", risk.alias("risk")), "device").checkpoint(eager=True)
    paid = merchant_risks(risks).checkpoint(eager=True)
    by_device.unpersist()
    by_merchant.unpersist()
    parts = [table.join(names.select(kind, f"{kind}_id"), kind).select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), "txn_count", "own_rate", "risk")
             for kind, table, names in (("device", risks, named_devices), ("merchant", paid, named_merchants))]
    return parts[0].unionByName(parts[1])
