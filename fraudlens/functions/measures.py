"""Exact, half-up rounded measures.

Fraud rates and means are reported rounded half-up (half away from zero) to a fixed number of
places. Rounding a binary double, or rounding Spark's decimal quotient (which is itself already
rounded to a limited scale), can land on the wrong side of a half. Every measure here therefore
divides exact integers: the numerator and denominator are turned into unscaled ``decimal(38,0)``
values and the quotient is taken with an exact integer division, so the result is the true
half-up rounding of the exact ratio. Everything stays a built-in expression, inside codegen.

Aggregations are written as :class:`Measure` objects: a list of partial aggregate expressions
(which Spark combines map-side before the shuffle) and a final expression over their results.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT = "decimal(38,0)"
_ids = count()


def _exact_int(c: Column) -> Column:
    return c.cast(_INT)


def _exact_quotient(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative exact integers a and positive b, computed exactly."""
    return ((a - F.pmod(a, b)) / b).cast(_INT)


def half_up(num_unscaled: Column, num_scale: int, den: Column, places: int) -> Column:
    """Round (num_unscaled / 10**num_scale) / den half away from zero to ``places`` digits.

    ``num_unscaled`` is an exact integer (the numerator without its decimal point) and
    ``den`` a count. Returns a double; NULL when ``den`` is 0 or NULL or the numerator is NULL.
    """
    n = _exact_int(num_unscaled)
    d = _exact_int(den)
    scale_num = 10**places
    scale_den = 10**num_scale
    # round(|x| * 10^p / (d * 10^s)) half-up == floor((2*|x|*10^p + d*10^s) / (2*d*10^s))
    a = F.abs(n) * F.lit(2 * scale_num).cast(_INT) + d * F.lit(scale_den).cast(_INT)
    b = d * F.lit(2 * scale_den).cast(_INT)
    q = _exact_quotient(a, b)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(scale_num)))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole for counts, exact, rounded half-up; NULL when whole is 0."""
    return half_up(_exact_int(part) * F.lit(100).cast(_INT), 0, whole, places)


def unscaled(c: Column, dtype: T.DataType) -> tuple[Column, int]:
    """An exact integer form of a numeric column and the decimal scale it carries."""
    if isinstance(dtype, T.DecimalType):
        return (c * F.lit(10**dtype.scale)).cast(_INT), dtype.scale
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(_INT), 0
    raise TypeError(f"exact means need an integer or decimal column, got {dtype.simpleString()}")


@dataclass
class Measure:
    """An output column computed from partial aggregates.

    ``aggs`` are aggregate expressions with private aliases; ``final`` reads those aliases.
    """

    name: str
    aggs: list[Column]
    final: Column
    helpers: list[str] = field(default_factory=list)


def _tmp(prefix: str) -> str:
    return f"__{prefix}_{next(_ids)}"


def count_rows(name: str = "txn_count") -> Measure:
    return Measure(name, [F.count(F.lit(1)).alias(name)], F.col(name), [])


def count_if(cond: Column, name: str) -> Measure:
    """Rows where ``cond`` is true; NULL conditions do not count."""
    return Measure(name, [F.count(F.when(cond, F.lit(1))).alias(name)], F.col(name), [])


def fraud_count(name: str = "fraud_count") -> Measure:
    return count_if(F.col("fraud") == 1, name)


def rate(name: str = "fraud_rate_pct", part: str = "fraud_count", whole: str = "txn_count") -> Measure:
    """A percentage of two count measures computed in the same aggregation."""
    return Measure(name, [], pct(F.col(part), F.col(whole)), [])


def rate_measures() -> list[Measure]:
    """txn_count, fraud_count and fraud_rate_pct: the standard fraud-rate triple."""
    return [count_rows(), fraud_count(), rate()]


def exact_mean(df: DataFrame, column: str, places: int, name: str, where: Column | None = None) -> Measure:
    """Mean of the non-NULL values of an integer or decimal column, exact, half-up rounded.

    ``where`` restricts the rows that take part (rows where it is NULL or false are skipped).
    NULL when no value qualifies.
    """
    dtype = df.schema[column].dataType
    value = F.col(column) if where is None else F.when(where, F.col(column))
    s, c = _tmp("sum"), _tmp("cnt")
    u, scale = unscaled(F.sum(value), _sum_type(dtype))
    return Measure(name, [u.alias(s), F.count(value).alias(c)], half_up(F.col(s), scale, F.col(c), places), [s, c])


def _sum_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(min(38, dtype.precision + 10), dtype.scale)
    return T.LongType()


def exact_sum(column: str, name: str, where: Column | None = None, zero_if_empty: bool = False) -> Measure:
    """Sum of a decimal column (no rounding needed: the input scale is kept) as a double."""
    value = F.col(column) if where is None else F.when(where, F.col(column))
    s = _tmp("sum")
    out = F.col(s).cast("double")
    if zero_if_empty:
        out = F.coalesce(out, F.lit(0.0))
    return Measure(name, [F.sum(value).alias(s)], out, [s])


def exposure(name: str = "total_fraud_exposure", zero_if_empty: bool = True) -> Measure:
    """Sum of amount over rows with fraud = 1, across currencies unconverted."""
    return exact_sum("amount", name, F.col("fraud") == 1, zero_if_empty)


def plain(name: str, agg: Column) -> Measure:
    """Any aggregate used as is."""
    return Measure(name, [agg.alias(name)], F.col(name), [])


def aggregate(df: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Group ``df`` by the key columns and compute ``measures`` in one pass.

    Derived keys (bands, dates) are added with ``withColumn`` before the call; Catalyst folds
    that projection into the scan stage, so the partial aggregate still runs before the shuffle.
    """
    aggs = [a for m in measures for a in m.aggs]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return grouped.select(*[F.col(k) for k in keys], *[m.final.alias(m.name) for m in measures])
