"""How far each feature has moved, month by month, from the period a model was trained on.

One pass over the transactions makes a quantile sketch per month and numeric feature, and counts the values of all others.
Sketches have a bounded size and can be merged, so the baseline's is put together from its months.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.timeparts import month_start

NOT_FEATURES = ["txn_id", "device_id", "merchant_id", "local_timestamp", "fraud"]
#: Size of a sketch: it puts a value's rank at most about 0.1% of the rows off.
SKETCH_SIZE = 6_000
#: Each distribution is represented by the values in the middle of every thousandth of its rows.
_POINTS = [(k + 0.5) / 1000 for k in range(1000)]
#: Stands for NULL, below all values.
_LOWEST = -1e300


@F.pandas_udf(T.DoubleType())
def _largest_difference(some: pd.Series, others: pd.Series) -> pd.Series:
    """The largest difference between the shares of two sorted lists at or below a value; null without lists."""
    def compare(a: np.ndarray | None, b: np.ndarray | None) -> float | None:
        if a is None or b is None:
            return None
        at = np.concatenate([a, b])
        return float(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())

    return pd.Series([compare(a, b) for a, b in zip(some, others)], dtype="float64")


def _numeric_distances(rows: DataFrame, features: list[str], size: int) -> DataFrame:
    """``feature, month, txn_count, distance``: the largest difference between two shares of rows at or below a value."""
    sketches = [F.kll_sketch_agg_double(F.coalesce(F.col(c).cast("double"), F.lit(_LOWEST)), size).alias(c) for c in features]
    monthly = rows.groupBy("is_baseline", "month").agg(F.count(F.lit(1)).alias("txn_count"), *sketches)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in features]))
    monthly = monthly.select("is_baseline", "month", "txn_count", each.alias("of")).select("is_baseline", "month", "txn_count", "of.*")
    baseline = monthly.where("is_baseline").groupBy("feature").agg(F.kll_merge_agg_double("sketch", size).alias("baseline"))
    both = monthly.where("not is_baseline").join(F.broadcast(baseline), "feature", "left")  # a row per feature

    points = F.array(*map(F.lit, _POINTS))
    quantiles = [F.when(F.col("baseline").isNotNull(), F.kll_sketch_get_quantile_double(c, points)) for c in ("sketch", "baseline")]
    return both.select("feature", "month", "txn_count", _largest_difference(*quantiles).alias("distance"))


def _value_distances(rows: DataFrame, features: list[str]) -> DataFrame:
    """``feature, month, txn_count, distance``: half the sum of differences between the values' shares of rows."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in features]))
    counts = rows.select("is_baseline", F.when(~F.col("is_baseline"), F.col("month")).alias("month"), each.alias("of"))
    counts = counts.groupBy("is_baseline", "month", "of.feature", "of.value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("is_baseline", "month", "feature").agg(F.sum("n").alias("total"))
    baseline_total = totals.where("is_baseline").select("feature", F.col("total").alias("baseline_total"))
    before = counts.where("is_baseline").select(F.col("feature").alias("known_of"), F.col("value").alias("known"), F.col("n").alias("baseline_n"))
    now = counts.where("not is_baseline").join(totals.where("not is_baseline").drop("is_baseline"), ["feature", "month"])
    now = now.join(before, (F.col("feature") == F.col("known_of")) & F.col("value").eqNullSafe(F.col("known")), "left")
    now = now.join(F.broadcast(baseline_total), "feature", "left")
    was = F.coalesce("baseline_n", F.lit(0)) / F.col("baseline_total")
    # Values that a month lacks differ by their whole share: all of the baseline's but those it has.
    distance = (F.sum(F.abs(F.col("n") / F.col("total") - was) - was) + 1) / 2
    return now.groupBy("feature", "month").agg(F.max("total").alias("txn_count"), distance.alias("distance"))


def _is_number(kind: T.DataType) -> bool:
    return isinstance(kind, (T.DecimalType, T.IntegerType, T.LongType, T.DoubleType))


def feature_drift(txns: DataFrame, baseline_end: datetime = datetime(2024, 1, 1), size: int = SKETCH_SIZE) -> DataFrame:
    """``feature, month, txn_count, distance`` from 0 (distributed as before ``baseline_end``) to 1, for every month since.

    NULL counts as a number below all others, and as a value of its own among texts and flags. Rows without a time are
    left out. ``distance`` is NULL if there is no baseline.
    """
    features = [f for f in txns.schema.fields if f.name not in NOT_FEATURES]
    end = F.lit(baseline_end).cast("timestamp_ntz")
    rows = txns.where("local_timestamp is not null").select(
        (F.col("local_timestamp") < end).alias("is_baseline"), month_start().alias("month"), *[f.name for f in features])
    numbers = [f.name for f in features if _is_number(f.dataType)]
    values = [f.name for f in features if not _is_number(f.dataType)]
    parts = ([_numeric_distances(rows, numbers, size)] if numbers else []) + ([_value_distances(rows, values)] if values else [])
    return reduce(DataFrame.unionByName, parts)
