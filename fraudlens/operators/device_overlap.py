"""How many of a merchant's devices return between two periods, from one stored summary per merchant and day.

A summary is a theta sketch: exact as long as a merchant has few devices, and of bounded size for large ones. Sketches of any days can
be united, and two periods' unions intersected, without reading transactions again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.timeparts import txn_date

#: Devices up to which a sketch is exact: 2 to this power. Beyond that, counts are about 0.3% off.
LG_ENTRIES = 17


def daily_devices(txns: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """``merchant_id, day, devices``: a sketch of the devices that each merchant saw on each day."""
    used = txns.where("merchant_id is not null and device_id is not null and local_timestamp is not null")
    return used.groupBy("merchant_id", txn_date("local_timestamp").alias("day")).agg(F.theta_sketch_agg("device_id", lg_entries).alias("devices"))


def device_overlap(daily: DataFrame, first: tuple[date, date], second: tuple[date, date], lg_entries: int = LG_ENTRIES) -> DataFrame:
    """``merchant_id, devices_first, devices_second, devices_both`` for merchants with devices in either period, both ends included."""
    inside = [F.col("day").between(*map(F.lit, period)) for period in (first, second)]
    unions = [F.theta_union_agg(F.when(is_inside, F.col("devices")), lg_entries) for is_inside in inside]
    found = daily.where(inside[0] | inside[1]).groupBy("merchant_id").agg(unions[0].alias("a"), unions[1].alias("b"))
    return found.select(
        "merchant_id", F.theta_sketch_estimate("a").alias("devices_first"), F.theta_sketch_estimate("b").alias("devices_second"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("devices_both"))
