"""Series of events that follow each other without a long pause, found from events counted in steps of time.

Events of one step lie less than a pause apart, so they belong to one series. What is put in order has one row per step,
however many events a busy card or device has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_starts(steps: DataFrame, key: str, pause: int) -> DataFrame:
    """``steps`` (``key, step, first, last``) with ``series_start``: when the series of each step began.

    ``first`` and ``last`` are the times of a step's first and last event, and a new series starts more than ``pause`` after the
    event before it.
    """
    in_order = Window.partitionBy(key).orderBy("step")
    is_first = F.coalesce(F.col("first") - F.lag("last").over(in_order) > pause, F.lit(True))
    marked = steps.withColumn("starts", F.when(is_first, F.col("first")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("series_start", F.max("starts").over(so_far)).drop("starts")
