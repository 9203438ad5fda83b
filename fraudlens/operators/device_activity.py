"""When devices are used: hours far above a device's own average, and sessions of continuous use.

Both count a device's requests in steps of time first (an hour, or the longest pause within a session). What is then
compared in time order has one row per device and step, however many requests a busy terminal sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.measures import half_up
from fraudlens.operators.series import series_starts

_HOUR, _MINUTE = 3_600_000_000, 60_000_000


def punctual(auths: DataFrame, most_hours: int) -> DataFrame:
    """Requests with a device that arrived at most ``most_hours`` after they were made, and not before."""
    made, received = F.unix_micros("requested_at"), F.unix_micros("received_at")
    return auths.where(F.col("device_id").isNotNull() & (made <= received) & (made >= received - most_hours * _HOUR))


def velocity_alerts(auths: DataFrame, hours: int = 24, least: int = 5, factor: int = 5) -> DataFrame:
    """Clock hours in which a device made at least ``least`` requests in one channel, and more than ``factor`` times its average there.

    The average is taken over the ``hours`` before, hours without requests included. ``final_at`` is when the hour ends.
    """
    hour = F.floor(F.unix_micros("requested_at") / _HOUR)
    counts = auths.groupBy("device_id", "payment_channel", hour.alias("hour")).agg(F.count(F.lit(1)).alias("txn_count"))
    before = Window.partitionBy("device_id", "payment_channel").orderBy("hour").rangeBetween(-hours, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("txn_count").over(before), F.lit(0)))
    jumps = counts.where((F.col("txn_count") >= least) & (F.col("txn_count") * hours > factor * F.col("before")))
    return jumps.select(
        "device_id", "payment_channel", F.timestamp_micros(F.col("hour") * _HOUR).alias("hour_start"), "txn_count",
        half_up(F.col("before"), 0, F.lit(hours), 4).alias("trailing_avg"), F.timestamp_micros((F.col("hour") + 1) * _HOUR).alias("final_at"))


def sessions(auths: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each device's requests in series without a pause of more than ``pause_minutes``.

    ``final_at`` is the time from which on a further request starts a session of its own.
    """
    pause = pause_minutes * _MINUTE
    made = F.unix_micros("requested_at")
    cards = auths.groupBy("device_id", F.floor(made / pause).alias("step"), "card_id").agg(
        F.min(made).alias("first"), F.max(made).alias("last"), F.count(F.lit(1)).alias("auth_count"), F.count_if(~F.col("approved")).alias("declined_count"))
    steps = cards.groupBy("device_id", "step").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    steps = series_starts(steps, "device_id", pause).select("device_id", "step", F.col("series_start").alias("session_start"))
    found = cards.join(steps, ["device_id", "step"]).groupBy("device_id", "session_start").agg(
        F.max("last").alias("last"), F.sum("auth_count").alias("auth_count"), F.sum("declined_count").alias("declined_count"),
        F.count_distinct("card_id").alias("distinct_cards"))
    return found.select(
        "device_id", F.timestamp_micros("session_start").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        "auth_count", "declined_count", "distinct_cards", F.timestamp_micros(F.col("last") + pause + 1).alias("final_at"))
