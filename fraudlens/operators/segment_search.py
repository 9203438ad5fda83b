"""Search for segments, combinations of up to three transaction traits, in which fraud concentrates.

The search works on counts. Values too rare to be in any segment are set aside first, the
transactions are then counted once per combination of the remaining trait values, and only those
counts are expanded into segments. A segment of the wanted size consists of conditions and pairs
that have that size too, so all comparisons read a result whose length depends on the smallest
share asked for, not on the number of transactions.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import bands
from fraudlens.functions.measures import half_up, pct
from fraudlens.session import checkpoint_dir

# Traits in the order in which a segment names them.
TRAITS = {
    "payment_channel": lambda: F.col("payment_channel"),
    "card_entry_mode": lambda: F.col("card_entry_mode"),
    "auth_result": lambda: F.col("auth_result"),
    "term_location": lambda: F.col("term_location"),
    "cross_border": lambda: F.col("cross_border").cast("string"),
    "card_present": lambda: F.col("card_present").cast("string"),
    "tokenised": lambda: F.col("tokenised").cast("string"),
    "amount_bucket": bands.amount_bucket,
    "decline_band": bands.decline_band,
    "ip_risk_band": bands.ip_risk_band,
    "card_age_band": bands.card_age_band,
}
MAX_CONDITIONS = 3


def _common_conditions(txns: DataFrame, min_rows: int) -> DataFrame:
    """(trait, value) held by at least ``min_rows`` rows; one pass, at most rows / min_rows per trait."""
    pairs = F.array(*[F.struct(F.lit(t).alias("trait"), c().alias("value")) for t, c in TRAITS.items()])
    counts = txns.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("trait", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_rows).select("trait", "value")


def fraud_segment_search(txns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Segments of at least ``min_share`` of all rows whose fraud rate beats every less specific segment's.

    A segment is one to three conditions ``trait=value`` on different traits; a NULL forms no condition.
    It is returned if its exact rate is above that of all rows and of every segment made from some of its
    conditions. Columns: segment, conditions, txn_count, fraud_count, fraud_rate_pct and lift, the rate
    divided by that of all rows. Without rows or frauds there is no such segment.
    """
    spark = txns.sparkSession
    checkpoint_dir(spark)
    all_rows, all_frauds = txns.agg(F.count(F.lit(1)), F.count_if(F.col("fraud") == 1)).first()
    min_rows = max(1, int((Decimal(str(min_share)) * all_rows).to_integral_value(ROUND_CEILING)))
    # At most 1 / min_share conditions per trait; each gets a number, in trait order.
    order = list(TRAITS)
    common = sorted(map(tuple, _common_conditions(txns, min_rows).collect()), key=lambda tv: (order.index(tv[0]), tv[1]))
    numbered = {}
    for number, (trait, value) in enumerate(common, start=1):
        numbered.setdefault(trait, []).append((number, value))
    coded = []
    for trait, column in TRAITS.items():
        code = F.lit(None).cast("int")
        for number, value in numbered.get(trait, []):
            code = F.when(column() == value, F.lit(number)).otherwise(code)
        coded.append(code.alias(trait))
    cells = txns.select("fraud", *coded).groupBy(*order).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("k")).checkpoint(eager=True)

    # A segment is the ascending list of its condition numbers, 0 where it has fewer than three.
    subsets = [(0,) * (MAX_CONDITIONS - size) + chosen for size in range(1, MAX_CONDITIONS + 1)
               for chosen in combinations(range(1, len(order) + 1), size)]
    picks = F.array(*[F.struct(*[F.lit(p).alias(f"p{i}") for i, p in enumerate(s)]) for s in subsets])
    codes = F.array(F.lit(0), *order)
    chosen = cells.select("n", "k", codes.alias("codes"), F.inline(picks)).select(
        "n", "k", *[F.get("codes", F.col(f"p{i}")).alias(f"c{i}") for i in range(MAX_CONDITIONS)])
    keys = [f"c{i}" for i in range(MAX_CONDITIONS)]
    segments = chosen.dropna(subset=keys).groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    segments = segments.where(F.col("n") >= min_rows).checkpoint(eager=True)

    # Compare with every segment that lacks one or more of the conditions.
    parts = F.array(*[
        F.struct(*[(F.col(c) if keep >> i & 1 else F.lit(0)).alias(f"o{i}") for i, c in enumerate(keys)])
        for keep in range(1, 2**MAX_CONDITIONS - 1)])
    sorted_part = F.array_sort(F.array(*[f"o{i}" for i in range(MAX_CONDITIONS)]))
    less = segments.select(*keys, "n", "k", F.inline(parts)).select(*keys, "n", "k", sorted_part.alias("part"))
    known = segments.select(F.array(*keys).alias("part"), F.col("n").alias("part_n"), F.col("k").alias("part_k"))
    exact = "decimal(38,0)"
    no_better = F.col("k").cast(exact) * F.col("part_n") <= F.col("part_k").cast(exact) * F.col("n")
    beaten = less.where(F.col("part") != F.array(*keys)).join(known, "part").where(no_better).select(*keys).distinct()
    above_all = F.col("k").cast(exact) * F.lit(all_rows) > F.lit(all_frauds).cast(exact) * F.col("n")
    best = segments.where(above_all).join(beaten, keys, "left_anti")

    texts = F.array(F.lit(None).cast("string"), *[F.lit(f"{trait}={value}") for trait, value in common])
    return best.select(
        F.array_join(F.array(*[F.get(texts, F.col(c)) for c in keys]), " & ").alias("segment"),
        F.size(F.array_remove(F.array(*keys), 0)).alias("conditions"),
        F.col("n").alias("txn_count"), F.col("k").alias("fraud_count"),
        pct(F.col("k"), F.col("n")).alias("fraud_rate_pct"),
        half_up(F.col("k").cast(exact) * F.lit(all_rows), 0, F.col("n").cast(exact) * F.lit(all_frauds), 2).alias("lift"),
    )
