"""Additive rule sets learned from labelled transactions, in the form of the rule and tier tables.

Hand-set rules can point the wrong way: a trait that was once typical of fraud may now be typical of
good customers. Here the points follow from counts. Every feature is cut into bins, one pass counts
the frauds in each bin, and a bin's weight is the log-odds of fraud in it, less those of the feature's
safest bin. Numbers may only become riskier in one direction, so each signal stays a short list of
limits that a person can check; texts are split into a riskier and a safer set of values.

Spark counts over all training rows and returns at most a few dozen rows per feature; turning those
into points is arithmetic on that small table. Limits come from exact percentiles of a bounded sample
chosen by a hash of the id, so the same transactions always give the same rules.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.operators.scoring import RuleSet, load_rule_set, signal_columns
from fraudlens.sources.tables import RULES_SCHEMA, TIERS_SCHEMA, TXN_COLUMNS

NAME = "learned"
#: Columns that are no traits of a payment.
NO_FEATURES = {"txn_id", "device_id", "merchant_id", "local_timestamp", "fraud"}
#: The most points that a transaction can reach.
MAX_TOTAL = 20
#: Shares of the rows below each candidate limit of a number.
QUANTILES = [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.98, 0.99]
#: Rows from which the limits are taken at most (about); all training rows are counted.
SAMPLE_ROWS = 100_000
#: A text value must hold this share of the training rows to be listed in a rule, which bounds the values.
LEAST_SHARE = 0.002
#: Rows at the overall fraud rate that are added to every bin, so that small bins don't get extreme weights.
PRIOR_ROWS = 200
#: How much likelier (natural logarithm) a feature's bins must make the labels for the feature to get points.
LEAST_GAIN = 4.0
#: The largest share of the training rows in each tier and those above it.
TIER_SHARES = {"CRITICAL": 0.01, "HIGH": 0.05, "MEDIUM": 0.25}


@dataclass(frozen=True)
class Bin:
    """Training rows with one value, or one range of values, of a feature."""

    value: str
    rows: int
    frauds: int


@dataclass(frozen=True)
class Step:
    """A condition of a signal and its weight in log-odds."""

    op: str
    threshold: Decimal | None
    values: list[str] | None
    weight: float


def _limits(train: DataFrame, rows: int, numbers: list[T.StructField]) -> dict[str, list[Decimal]]:
    """Candidate limits of every number, ascending, that fit the rule table's type."""
    share = F.pmod(F.xxhash64("txn_id"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    sample = train.where(share < F.lit(SAMPLE_ROWS / rows)) if rows > SAMPLE_ROWS else train
    found = sample.agg(*[F.percentile(F.col(f.name).cast("double"), F.lit(QUANTILES)).alias(f.name) for f in numbers]).first()
    limits = {}
    for f in numbers:
        step = Decimal("0.0001") if isinstance(f.dataType, T.DecimalType) else Decimal(1)
        cuts = {Decimal(repr(v)).quantize(step, ROUND_CEILING) for v in found[f.name] or []}
        limits[f.name] = sorted(c for c in cuts if abs(c) < 1_000_000)
    return limits


def _count_bins(train: DataFrame, rows: int, limits: dict[str, list[Decimal]], texts: list[str], flags: list[str]) -> dict[str, list[Bin]]:
    """Rows and frauds per feature and bin; a number's bin is how many of its limits it reaches. NULLs have no bin."""

    def reached(name: str) -> Column:
        count = sum((F.when(F.col(name) >= F.lit(t), 1).otherwise(0) for t in limits[name]), F.lit(0))
        return F.when(F.col(name).isNotNull(), count)

    bins = {**{n: reached(n) for n in limits}, **{n: F.col(n) for n in texts + flags}}
    long = train.select("fraud", F.inline(F.array(*[
        F.struct(F.lit(n).alias("feature"), b.cast("string").alias("value")) for n, b in bins.items()])))
    counts = long.where("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"), F.sum("fraud").alias("frauds"))
    counts = counts.where(~F.col("feature").isin(texts) | (F.col("rows") >= F.lit(rows * LEAST_SHARE)))
    found: dict[str, list[Bin]] = {n: [] for n in bins}
    for r in counts.collect():
        found[r["feature"]].append(Bin(r["value"], r["rows"], r["frauds"]))
    return found


def _rate(bins: list[Bin], overall: float) -> float:
    return (sum(b.frauds for b in bins) + PRIOR_ROWS * overall) / (sum(b.rows for b in bins) + PRIOR_ROWS)


def _log_odds(rate: float) -> float:
    return log(rate / (1 - rate))


def _gain(groups: list[list[Bin]]) -> float:
    """How much likelier the labels are with a fraud rate per group than with one for all."""

    def likelihood(bins: list[Bin]) -> float:
        rows, frauds = sum(b.rows for b in bins), sum(b.frauds for b in bins)
        return sum(k * log(k / rows) for k in (frauds, rows - frauds) if k)

    return sum(likelihood(g) for g in groups) - likelihood([b for g in groups for b in g])


def _rising(bins: list[Bin], overall: float) -> list[list[Bin]]:
    """Merge neighbouring bins until the fraud rate rises from group to group."""
    groups: list[list[Bin]] = []
    for b in bins:
        groups.append([b])
        while len(groups) > 1 and _rate(groups[-2], overall) >= _rate(groups[-1], overall):
            last = groups.pop()
            groups[-1] = groups[-1] + last
    return groups


def _number_steps(bins: list[Bin], limits: list[Decimal], overall: float) -> tuple[float, list[Step]]:
    """The gain and steps of a number, riskiest first, in the direction that explains more."""
    ordered = sorted(bins, key=lambda b: int(b.value))
    up, down = _rising(ordered, overall), _rising(ordered[::-1], overall)
    op, groups = ("ge", up) if _gain(up) >= _gain(down) else ("lt", down)
    safest = _log_odds(_rate(groups[0], overall)) if groups else 0.0
    steps = []
    for group in groups[:0:-1]:
        # A group is entered at its bin next to the safer ones.
        edge = int(group[0].value)
        threshold = limits[edge - 1] if op == "ge" else limits[edge]
        steps.append(Step(op, threshold, None, _log_odds(_rate(group, overall)) - safest))
    return _gain(groups), steps


def _text_steps(bins: list[Bin], overall: float) -> tuple[float, list[Step]]:
    """The gain and the one step of a text: its riskier values, split off where that explains most."""
    ordered = sorted(bins, key=lambda b: (-_rate([b], overall), b.value))
    splits = [(ordered[:k], ordered[k:]) for k in range(1, len(ordered))]
    if not splits:
        return 0.0, []
    risky, safe = max(splits, key=lambda s: _gain(list(s)))
    weight = _log_odds(_rate(risky, overall)) - _log_odds(_rate(safe, overall))
    # The best of many splits explains something even in noise, more with every value.
    return _gain([risky, safe]) - len(bins) / 3, [Step("in", None, sorted(b.value for b in risky), weight)]


def _flag_steps(bins: list[Bin], overall: float) -> tuple[float, list[Step]]:
    """The gain and step of a flag whose absence is riskier; rules have no condition for a set flag."""
    by_value = {b.value: [b] for b in bins}
    if len(by_value) < 2:
        return 0.0, []
    weight = _log_odds(_rate(by_value["false"], overall)) - _log_odds(_rate(by_value["true"], overall))
    return (_gain(list(by_value.values())), [Step("is_false", None, None, weight)]) if weight > 0 else (0.0, [])


def _points(signals: dict[str, list[Step]]) -> dict[str, list[tuple[Step, int]]]:
    """Whole points in proportion to the weights, as fine as ``MAX_TOTAL`` allows."""
    for per_unit in range(200, 0, -1):
        given = {n: [(s, round(s.weight * per_unit / 10)) for s in steps] for n, steps in signals.items()}
        if sum(max(p for _, p in steps) for steps in given.values()) <= MAX_TOTAL:
            return given
    return {}


def learn_rules(txns: DataFrame, test_from: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """A rule set named 'learned' with the columns of the rule table, from rows labelled 0 or 1 before ``test_from``.

    Rows without a time or a label have no influence. A feature gets a signal if its bins explain the labels
    better than chance would. Without both labels there are no rules.
    """
    train = _training_rows(txns, test_from)
    size = train.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("fraud"), F.lit(0)).alias("frauds")).first()
    rows: list[tuple] = []
    if 0 < size["frauds"] < size["rows"]:
        features = [f for f in txns.schema.fields if f.name in TXN_COLUMNS and f.name not in NO_FEATURES]
        texts = [f.name for f in features if isinstance(f.dataType, T.StringType)]
        flags = [f.name for f in features if isinstance(f.dataType, T.BooleanType)]
        limits = _limits(train, size["rows"], [f for f in features if f.name not in texts + flags])
        overall = size["frauds"] / size["rows"]
        signals = {}
        for name, bins in _count_bins(train, size["rows"], limits, texts, flags).items():
            if name in limits:
                gain, steps = _number_steps(bins, limits[name], overall)
            else:
                gain, steps = (_text_steps if name in texts else _flag_steps)(bins, overall)
            if steps and gain >= LEAST_GAIN:
                signals[name] = steps
        for name, steps in sorted(_points(signals).items()):
            # Of neighbouring steps with equal points only the widest is needed.
            kept = [(s, p) for k, (s, p) in enumerate(steps) if p > 0 and (k + 1 == len(steps) or steps[k + 1][1] != p)]
            rows += [(NAME, f"s_{name}", k, name, s.op, s.threshold, s.values, p) for k, (s, p) in enumerate(kept, 1)]
    return txns.sparkSession.createDataFrame(rows, RULES_SCHEMA)


def _training_rows(txns: DataFrame, test_from: dt.datetime) -> DataFrame:
    start = F.lit(test_from.isoformat(sep=" ")).cast("timestamp_ntz")
    return txns.where(F.col("fraud").isin(0, 1) & (F.col("local_timestamp") < start))


def tier_limits(txns: DataFrame, rules: DataFrame, test_from: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Cut-offs of the four tiers for learned ``rules``, with the columns of the tier table.

    Each tier starts at the lowest score that at most its share of the training rows reaches, and above the tier below it.
    """
    spark = txns.sparkSession
    no_tiers = spark.createDataFrame([], TIERS_SCHEMA)
    rule_set = RuleSet(NAME, (), ()) if rules.isEmpty() else load_rule_set(rules, no_tiers, NAME)
    total = sum((c for _, c in signal_columns(rule_set)), F.lit(0))
    counts = {r["total"]: r["count"] for r in _training_rows(txns, test_from).groupBy(total.alias("total")).count().collect()}
    limits, below = {"LOW": 0}, 0
    for tier, share in reversed(TIER_SHARES.items()):
        most = share * sum(counts.values())
        below = next(s for s in range(below + 1, MAX_TOTAL + 5) if s > MAX_TOTAL or sum(n for t, n in counts.items() if t >= s) <= most)
        limits[tier] = below
    return spark.createDataFrame([(NAME, tier, least) for tier, least in limits.items()], TIERS_SCHEMA)
