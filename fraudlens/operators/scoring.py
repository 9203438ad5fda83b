"""Additive rule scoring with rule sets held as data.

A rule set is rows of the rule table: (rule_set, signal, seq, feature, op, threshold,
match_values, points). A signal is worth the points of its lowest-``seq`` rule that holds, else 0;
a rule whose inputs are NULL does not hold. The total is the sum of the signals, and the tier is
the tier of the tier table with the highest ``min_score`` not above the total.

The rule and tier tables are configuration of bounded size: they are read once on the driver and
compiled into one projection of ``CASE WHEN`` chains, so scoring is a single narrow stage inside
whole-stage codegen - no join of transactions against rules, no Python, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import timeparts
from fraudlens.functions.measures import (
    aggregate,
    count_if,
    count_rows,
    exact_mean,
    exposure,
    fraud_count,
    half_up,
    pct,
    plain,
    rate,
    rate_measures,
)

# Display order of the known signal columns; signals not listed follow in name order.
SIGNAL_ORDER = [
    "s_cross_border",
    "s_card_not_present",
    "s_not_tokenised",
    "s_ip_risk",
    "s_decline_rate",
    "s_chargebacks",
    "s_auth_fail",
    "s_new_card",
    "s_device_diversity",
    "s_country_diversity",
    "s_amount_spike",
    "s_night_heavy",
    "s_high_util",
]

# Columns carried in front of the signals in a scored table.
CARRIED = ["txn_id", "fraud", "amount", "payment_channel", "auth_result"]


@dataclass(frozen=True)
class Rule:
    signal: str
    seq: int
    feature: str
    op: str
    threshold: Decimal | None
    match_values: tuple[str, ...] | None
    points: int


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[Rule, ...]
    tiers: tuple[tuple[str, int], ...]  # (tier, min_score), highest min_score first

    @property
    def signals(self) -> list[str]:
        names = {r.signal for r in self.rules}
        known = [s for s in SIGNAL_ORDER if s in names]
        return known + sorted(names - set(known))

    @property
    def max_score(self) -> int:
        best: dict[str, int] = {}
        for r in self.rules:
            best[r.signal] = max(best.get(r.signal, 0), r.points)
        return sum(best.values())


def load_rule_set(rules: DataFrame, tiers: DataFrame, rule_set: str) -> RuleSet:
    """Read one rule set and its tiers from the rule and tier tables, whole: they are configuration."""
    rows = rules.where(F.col("rule_set") == rule_set).collect()
    if not rows:
        raise ValueError(f"rule set {rule_set!r} is not in the rule table")
    parsed = {
        (r["signal"], r["seq"]): Rule(
            r["signal"], int(r["seq"]), r["feature"], r["op"], r["threshold"],
            tuple(r["match_values"]) if r["match_values"] is not None else None, int(r["points"]),
        )
        for r in rows
    }
    tier_rows = tiers.where(F.col("rule_set") == rule_set).collect()
    tier_map = {t["tier"]: int(t["min_score"]) for t in tier_rows}
    ordered = tuple(sorted(tier_map.items(), key=lambda kv: (-kv[1], kv[0])))
    return RuleSet(rule_set, tuple(sorted(parsed.values(), key=lambda r: (r.signal, r.seq))), ordered)


def rule_condition(rule: Rule) -> Column:
    """The condition of one rule; NULL (so not holding) when an input is NULL."""
    f = F.col(rule.feature)
    t = F.lit(rule.threshold) if rule.threshold is not None else None
    if rule.op == "is_false":
        return f == F.lit(False)
    if rule.op == "ge":
        return f >= t
    if rule.op == "lt":
        return f < t
    if rule.op == "eq":
        return f == t
    if rule.op == "in":
        return f.isin(list(rule.match_values or ()))
    if rule.op == "contains":
        values = list(rule.match_values or ())
        if not values:
            return F.lit(False)
        cond = f.contains(values[0])
        for v in values[1:]:
            cond = cond | f.contains(v)
        return cond
    if rule.op == "above_mean_plus_k_std":
        return F.col("amount") > F.col("mean_amount_30d") + t * F.col("std_amount_30d")
    raise ValueError(f"unknown rule op {rule.op!r} for signal {rule.signal}")


def signal_column(rules: list[Rule]) -> Column:
    """Points of the lowest-seq rule that holds, else 0."""
    expr = None
    for r in sorted(rules, key=lambda r: r.seq):
        cond = rule_condition(r)
        expr = F.when(cond, F.lit(r.points)) if expr is None else expr.when(cond, F.lit(r.points))
    return expr.otherwise(F.lit(0)).cast("int")


def tier_column(rs: RuleSet, total: Column) -> Column:
    """Tier with the highest min_score not above the total."""
    expr = None
    for tier, min_score in rs.tiers:
        cond = total >= F.lit(min_score)
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr if expr is not None else F.lit(None).cast("string")


def signal_columns(rs: RuleSet) -> list[tuple[str, Column]]:
    by_signal: dict[str, list[Rule]] = {}
    for r in rs.rules:
        by_signal.setdefault(r.signal, []).append(r)
    return [(s, signal_column(by_signal[s])) for s in rs.signals]


def risk_signals(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "script") -> DataFrame:
    """Per transaction: the carried columns and the points of every signal, without a total."""
    rs = load_rule_set(rules, tiers, rule_set)
    return txns.select(*CARRIED, *[c.alias(name) for name, c in signal_columns(rs)])


def score(txns: DataFrame, rs: RuleSet, carried: list[str] | None = None) -> DataFrame:
    """Carried columns, one int column per signal, total_risk_score and risk_tier."""
    carried = CARRIED if carried is None else carried
    sigs = signal_columns(rs)
    scored = txns.select(*carried, *[c.alias(name) for name, c in sigs])
    total = sum((F.col(name) for name, _ in sigs), F.lit(0)).cast("int")
    scored = scored.withColumn("total_risk_score", total)
    return scored.withColumn("risk_tier", tier_column(rs, F.col("total_risk_score")))


def score_with(txns: DataFrame, rs: RuleSet, extra: dict[str, Column]) -> DataFrame:
    """Score while keeping selected inputs; ``extra`` maps output names to expressions."""
    sigs = signal_columns(rs)
    total = sum((c for _, c in sigs), F.lit(0)).cast("int")
    out = txns.select(*[e.alias(n) for n, e in extra.items()], total.alias("total_risk_score"))
    return out.withColumn("risk_tier", tier_column(rs, F.col("total_risk_score")))


def risk_scores(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "script") -> DataFrame:
    """Score every transaction under one rule set (script: 13 signals, 0-20)."""
    return score(txns, load_rule_set(rules, tiers, rule_set))


def risk_scores_revised(txns: DataFrame, rules: DataFrame, tiers: DataFrame) -> DataFrame:
    """Score every transaction under the revised rule set (12 signals, 0-18)."""
    return risk_scores(txns, rules, tiers, "revised")


def risk_scores_from_rule_table(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "script") -> DataFrame:
    """Score under any rule set of the rule table, signals as a map from signal name to points."""
    rs = load_rule_set(rules, tiers, rule_set)
    sigs = signal_columns(rs)
    points = F.create_map(*[x for name, c in sigs for x in (F.lit(name), c)])
    total = sum((c for _, c in sigs), F.lit(0)).cast("int")
    out = txns.select("txn_id", F.lit(rule_set).alias("rule_set"), points.alias("signal_points"), total.alias("total_risk_score"))
    return out.withColumn("risk_tier", tier_column(rs, F.col("total_risk_score")))


def tier_summary(scored: DataFrame) -> DataFrame:
    """Per tier: volume, frauds, rate, mean score, mean amount and exposure, highest tier first.

    Tiers are ordered by the lowest score observed in them, descending (not an output column).
    """
    out = aggregate(
        scored.withColumn("__score", F.col("total_risk_score")),
        ["risk_tier"],
        [
            count_rows(),
            fraud_count("actual_fraud"),
            rate(part="actual_fraud"),
            exact_mean(scored, "total_risk_score", 2, "avg_risk_score"),
            exact_mean(scored, "amount", 2, "avg_amount"),
            exposure("total_fraud_exposure"),
            _min_score(),
        ],
    )
    return out.orderBy(F.col("__min_score").desc(), F.col("risk_tier").asc_nulls_first()).drop("__min_score")


def _min_score():
    return plain("__min_score", F.min("total_risk_score"))


def risk_tier_summary(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "script") -> DataFrame:
    """Per risk tier under a rule set: volume, actual frauds, rate, mean score, mean amount, exposure."""
    rs = load_rule_set(rules, tiers, rule_set)
    scored = score_with(txns, rs, {"fraud": F.col("fraud"), "amount": F.col("amount")})
    return tier_summary(scored)


def risk_tier_summary_revised(txns: DataFrame, rules: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per risk tier under the revised rule set: the data behind the dashboard treemap."""
    return risk_tier_summary(txns, rules, tiers, "revised")


def risk_tier_lift(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "revised") -> DataFrame:
    """Fraud rate of each tier against the overall rate, as lift = tier rate / overall rate."""
    rs = load_rule_set(rules, tiers, rule_set)
    scored = score_with(txns, rs, {"fraud": F.col("fraud")})
    per = aggregate(scored, ["risk_tier"], rate_measures() + [_min_score()])
    everything = Window.partitionBy()
    n_all = F.sum("txn_count").over(everything)
    k_all = F.sum("fraud_count").over(everything)
    out = per.select(
        "risk_tier", "txn_count", "fraud_count", "fraud_rate_pct",
        pct(k_all, n_all).alias("baseline_rate_pct"),
        half_up(F.col("fraud_count").cast("decimal(38,0)") * n_all, 0, F.col("txn_count") * k_all, 2).alias("lift"),
        "__min_score",
    )
    return out.orderBy(F.col("__min_score").desc()).drop("__min_score")


def risk_tier_by_channel(txns: DataFrame, rules: DataFrame, tiers: DataFrame, rule_set: str = "script") -> DataFrame:
    """Fraud rate per payment channel within each risk tier."""
    rs = load_rule_set(rules, tiers, rule_set)
    scored = score_with(txns, rs, {"fraud": F.col("fraud"), "payment_channel": F.col("payment_channel")})
    out = aggregate(scored, ["risk_tier", "payment_channel"], rate_measures())
    return out.orderBy(F.col("risk_tier").asc_nulls_first(), F.col("payment_channel").asc_nulls_first())


def rule_set_tier_crosstab(txns: DataFrame, rules: DataFrame, tiers: DataFrame,
                           left: str = "script", right: str = "revised") -> DataFrame:
    """Cross-tabulate each transaction's tier under two rule sets, with frauds."""
    a = load_rule_set(rules, tiers, left)
    b = load_rule_set(rules, tiers, right)
    total_a = sum((c for _, c in signal_columns(a)), F.lit(0))
    total_b = sum((c for _, c in signal_columns(b)), F.lit(0))
    both = txns.select(
        tier_column(a, total_a).alias(f"{left}_tier"), tier_column(b, total_b).alias(f"{right}_tier"), "fraud"
    )
    out = aggregate(both, [f"{left}_tier", f"{right}_tier"], [count_rows(), fraud_count()])
    return out.orderBy(f"{left}_tier", f"{right}_tier")


def signal_hit_rates(txns: DataFrame, rules: DataFrame, tiers: DataFrame,
                     rule_sets: tuple[str, ...] = ("script", "revised")) -> DataFrame:
    """Per rule set and signal: hits, frauds among hits, hit rate, precision and recall.

    Every signal is a pair of conditional counts of one aggregation; its single row is then unpivoted.
    """
    is_fraud = F.col("fraud") == 1
    counts, rows = [], []
    for name in rule_sets:
        for signal, points in signal_columns(load_rule_set(rules, tiers, name)):
            hits, frauds = f"hits_{len(rows)}", f"frauds_{len(rows)}"
            counts += [F.count_if(points > 0).alias(hits), F.count_if((points > 0) & is_fraud).alias(frauds)]
            rows.append(F.struct(F.lit(name).alias("rule_set"), F.lit(signal).alias("signal"),
                                 F.col(hits).alias("hits"), F.col(frauds).alias("hit_frauds")))
    totals = txns.agg(F.count(F.lit(1)).alias("__rows"), F.count_if(is_fraud).alias("__frauds"), *counts)
    per = totals.select("__rows", "__frauds", F.inline(F.array(*rows)))
    return per.select(
        "rule_set", "signal", "hits", "hit_frauds",
        pct(F.col("hits"), F.col("__rows")).alias("hit_rate_pct"),
        pct(F.col("hit_frauds"), F.col("hits")).alias("precision_pct"),
        pct(F.col("hit_frauds"), F.col("__frauds")).alias("recall_pct"),
    ).orderBy("rule_set", "signal")


def score_threshold_curve(txns: DataFrame, rules: DataFrame, tiers: DataFrame,
                          rule_sets: tuple[str, ...] = ("script", "revised")) -> DataFrame:
    """Per rule set and threshold 0..max: rows flagged (score >= threshold), their frauds, precision, recall.

    One aggregation counts rows and frauds per (rule set, score); the cumulative counts from
    the top score down are a window over that small table (at most max score + 1 rows per set).
    The threshold grid comes from each rule set's maximum, so thresholds never seen still appear.
    """
    sets = [load_rule_set(rules, tiers, r) for r in rule_sets]
    per_set = [
        F.struct(F.lit(rs.name).alias("rule_set"), sum((c for _, c in signal_columns(rs)), F.lit(0)).cast("int").alias("score"))
        for rs in sets
    ]
    long = txns.select("fraud", F.inline(F.array(*per_set)))
    per_score = aggregate(long, ["rule_set", "score"], [count_rows("n"), fraud_count("k")])
    grid_rows = [(rs.name, t) for rs in sets for t in range(rs.max_score + 1)]
    spark = txns.sparkSession
    grid = spark.createDataFrame(grid_rows, "rule_set string, threshold int")
    # Scores above the set's maximum cannot occur; the grid bounds the join to (max + 1) rows per set.
    joined = grid.join(per_score.withColumnRenamed("score", "threshold"), ["rule_set", "threshold"], "left").fillna(0, ["n", "k"])
    down = Window.partitionBy("rule_set").orderBy(F.col("threshold").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("rule_set")
    out = joined.select(
        "rule_set", "threshold",
        F.sum("n").over(down).alias("flagged"),
        F.sum("k").over(down).alias("flagged_frauds"),
        F.sum("k").over(everything).alias("__all_frauds"),
    )
    return out.select(
        "rule_set", "threshold", "flagged", "flagged_frauds",
        pct(F.col("flagged_frauds"), F.col("flagged")).alias("precision_pct"),
        pct(F.col("flagged_frauds"), F.col("__all_frauds")).alias("recall_pct"),
    ).orderBy("rule_set", "threshold")


def rule_set_backtest_by_month(txns: DataFrame, rules: DataFrame, tiers: DataFrame,
                               rule_sets: tuple[str, ...] = ("script", "revised"),
                               flagged_tiers: tuple[str, ...] = ("HIGH", "CRITICAL")) -> DataFrame:
    """Per rule set and calendar month: rows, frauds, rows flagged (in ``flagged_tiers``), flagged
    frauds, precision and recall, to see whether a rule set's hit quality drifts over time.

    Both rule sets are scored in one scan (one row per transaction and rule set) and counted in
    one aggregation keyed by (rule set, month).
    """
    sets = [load_rule_set(rules, tiers, r) for r in rule_sets]
    per_set = [
        F.struct(F.lit(rs.name).alias("rule_set"),
                 tier_column(rs, sum((c for _, c in signal_columns(rs)), F.lit(0))).alias("tier"))
        for rs in sets
    ]
    long = txns.select(timeparts.month_start().alias("month"), "fraud", F.inline(F.array(*per_set)))
    is_fraud = F.col("fraud") == 1
    flagged = F.col("tier").isin(list(flagged_tiers))
    out = aggregate(long, ["rule_set", "month"], [
        count_rows(), fraud_count(), count_if(flagged, "flagged"), count_if(flagged & is_fraud, "flagged_frauds"),
    ])
    return out.select(
        "rule_set", "month", "txn_count", "fraud_count", "flagged", "flagged_frauds",
        pct(F.col("flagged_frauds"), F.col("flagged")).alias("precision_pct"),
        pct(F.col("flagged_frauds"), F.col("fraud_count")).alias("recall_pct"),
    ).orderBy("rule_set", F.col("month").asc_nulls_first())
