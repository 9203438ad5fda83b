"""What a card's own history says at the moment of each authorisation request.

A statistic over the last 30 days is a running sum in which every request enters right after its own
time and leaves 30 days later. Distinct values and the spread over merchant categories follow from running
sums too: a value enters with its first use after a break longer than the window, and leaves after the last one before
such a break. So no request is compared with the others of its window, and the work grows with the number of requests only.

All requests of a card are shuffled to one task, and every window stays within a card, so nothing is shuffled again.
A card with very many requests, such as one used by a whole fleet, is spread over tasks by day instead: sums can be
continued from day to day, so each day starts from the sums of all days before it. This takes more shuffles, but only for such cards.

Largest amounts can't be summed up. Time is cut into blocks as long as the window, so a window covers the rest of
one block and the beginning of the next. For cards spread by day it has three parts: the rest of its first day, the whole days in between,
and the current day so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudlens.functions.measures import half_up
from fraudlens.session import checkpoint_dir

DAY = 86_400_000_000
#: Requests from which on a card is spread over tasks by day.
BUSY_CARD = 100_000
#: Requests of other cards that a task gets on average. They are sorted several times, so more would take much memory.
TASK_REQUESTS = 25_000
#: Cards spread at most, those with the most requests. Every task gets their list, so it mustn't grow with the data.
MOST_BUSY = 100_000
#: Entropy terms are kept as integers, in units of 2 to this power, so that what enters and leaves cancels exactly.
_UNIT_BITS = 26

_SUMS = ["total", "amounts", "cents", "squares", "known", "declined", "devices", "merchants", "countries", "codes", "spread"]


def distinct_auths(auths: DataFrame) -> DataFrame:
    """Each request once, however often it was delivered."""
    return auths.dropDuplicates(["auth_id"])


def _entropy_term(n: Column) -> Column:
    return F.when(n > 0, F.round(n * F.log2(n) * 2**_UNIT_BITS).cast("long")).otherwise(0)


def _own_sums() -> dict[str, Column]:
    """What a request itself adds to its card's sums."""
    cents = (F.coalesce("amount", F.lit(0)) * 100).cast("decimal(18,0)")
    return {"total": F.lit(1), "amounts": F.col("amount").isNotNull().cast("int"), "cents": cents, "squares": cents * cents,
            "known": F.col("approved").isNotNull().cast("int"), "declined": F.coalesce(~F.col("approved"), F.lit(False)).cast("int")}


def _changes(given: dict[str, Column]) -> list[Column]:
    """A column for each sum; those not given don't change."""
    return [given.get(c, F.lit(0)).cast("decimal(38,0)" if c in ("cents", "squares") else "long").alias(c) for c in _SUMS]


def _before(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)


def _sums_before(events: DataFrame, keys: list[str], *others: str) -> DataFrame:
    """For each request among ``events``: all changes before it added up, and the time of the request before it."""
    before = _before(*keys)
    return events.select("auth_id", "card_id", "at", *others, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in _SUMS],
                         F.max("last_at").over(before).alias("last_at")).where("auth_id is not null")


def _history_by_card(rows: DataFrame, days: int, merchant_days: int) -> DataFrame:
    """Sums and largest amount before each request, for ``rows`` partitioned by card."""
    for name, column, length in [("devices", "device_id", days), ("merchants", "merchant_id", merchant_days), ("countries", "merchant_country", days)]:
        uses = Window.partitionBy("card_id", column).orderBy("at")
        since, until = F.col("at") - F.lag("at").over(uses), F.lead("at").over(uses) - F.col("at")
        enters, leaves = (F.col(column).isNotNull() & F.coalesce(pause > length * DAY, F.lit(True)) for pause in (since, until))
        rows = rows.withColumns({f"{name}_enter": enters.cast("int"), f"{name}_leave": leaves.cast("int")}).drop(column)

    # A request enters (1), leaves (-1), and its merchant leaves at a time of its own (0).
    step = F.col("step")
    events = rows.withColumn("step", F.explode(F.array(F.lit(1), F.lit(-1), F.lit(0)))).where("step != 0 or merchants_leave = 1").select(
        F.when(step == 1, F.col("auth_id")).alias("auth_id"), "card_id", "step", "amount", "approved", "mcc",
        (F.col("at") + F.when(step == 1, 0).when(step == -1, days * DAY).otherwise(merchant_days * DAY)).alias("at"),
        F.when(step == 1, F.col("merchants_enter")).when(step == 0, -1).otherwise(0).alias("merchants"),
        *[F.when(step == 1, F.col(f"{c}_enter")).when(step == -1, -F.col(f"{c}_leave")).otherwise(0).alias(c) for c in ("devices", "countries")])

    same_code = Window.partitionBy("card_id", "mcc").orderBy("at", F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    uses = F.sum("step").over(same_code)
    codes = F.when(F.col("mcc").isNotNull(), step).otherwise(0)
    events = events.withColumn("spread", F.when(codes != 0, _entropy_term(uses) - _entropy_term(uses - step)).otherwise(0)).withColumn("codes", codes).drop("mcc")

    # Blocks compare before amounts, so what comes last among the earlier requests is the largest amount of their latest block.
    events = events.withColumn("block", F.col("at") - F.pmod("at", F.lit(days * DAY)))
    later = Window.partitionBy("card_id", "block").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("largest", F.max(F.when(step == -1, F.col("amount"))).over(later))
    latest = F.max(F.when((step == 1) & F.col("amount").isNotNull(), F.struct("block", "amount"))).over(_before("card_id"))
    events = events.withColumn("latest", latest).withColumn(
        "largest", F.greatest("largest", F.when(F.col("latest.block").eqNullSafe(F.col("block")), F.col("latest.amount"))))

    sums = {name: value * step for name, value in _own_sums().items()} | {"total": F.when(step == 1, 1).otherwise(0)}
    sums |= {name: F.col(name) for name in ("devices", "merchants", "countries", "codes", "spread")}
    return _sums_before(events.select("auth_id", "card_id", "at", F.when(step == 1, F.col("at")).alias("last_at"), "largest", *_changes(sums)), ["card_id"], "largest")


def _with_past(events: DataFrame, keys: list[str], sums: list[str], latest: list[str] | None = None) -> DataFrame:
    """``events`` and, before each day (``span``) but a card's first, a row with what all earlier days add up to."""
    by_day = events.where("span is not null").groupBy(*keys, "span").agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in latest or []])
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    past = by_day.select(
        *keys, "span", (F.col("span") * DAY - 1).alias("at"), F.lit(True).alias("is_past"),
        *[F.sum(c).over(earlier).cast(events.schema[c].dataType).alias(c) for c in sums], *[F.max(c).over(earlier).alias(c) for c in latest or []])
    return events.withColumn("is_past", F.lit(False)).unionByName(past.where(F.col(sums[0]).isNotNull()), allowMissingColumns=True)


def _value_changes(rows: DataFrame, days: int, merchant_days: int) -> DataFrame:
    """When the number of distinct values in a card's window changes, and by how much."""
    kinds = {"devices": ("device_id", days), "merchants": ("merchant_id", merchant_days), "countries": ("merchant_country", days), "codes": ("mcc", days)}
    values = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"), F.lit(length * DAY).alias("length")) for kind, (c, length) in kinds.items()]))
    uses = rows.select("card_id", "at", values.alias("use")).where("use.value is not null").select("card_id", "at", "use.*")
    moves = F.explode(F.array(F.struct(F.col("at"), F.lit(1).alias("change")), F.struct((F.col("at") + F.col("length")).alias("at"), F.lit(-1).alias("change"))))
    events = uses.select("card_id", "kind", "value", moves.alias("move")).select("card_id", "kind", "value", "move.*")
    events = _with_past(events.withColumn("span", F.floor(F.col("at") / DAY)), ["card_id", "kind", "value"], ["change"])

    so_far = Window.partitionBy("card_id", "kind", "value", "span").orderBy("at", F.desc("change")).rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("after", F.sum("change").over(so_far)).where("not is_past")
    before, after = F.col("after") - F.col("change"), F.col("after")

    appears = F.when(before == 0, 1).when(after == 0, -1).otherwise(0)
    code = F.col("kind") == "codes"
    changes = {kind: F.when(F.col("kind") == kind, appears).otherwise(0) for kind in kinds if kind != "codes"}
    changes |= {"codes": F.when(code, F.col("change")).otherwise(0), "spread": F.when(code, _entropy_term(after) - _entropy_term(before)).otherwise(0)}
    found = counted.select("card_id", "at", *[c.cast("long").alias(name) for name, c in changes.items()])
    return found.where(" or ".join(f"{name} != 0" for name in changes))


def _largest_amounts(rows: DataFrame, days: int) -> DataFrame:
    """``auth_id, largest``: the largest amount of the card in the ``days`` before each request."""
    own = rows.select("card_id", "at", F.floor(F.col("at") / DAY).alias("day"), "amount", "auth_id", F.lit(False).alias("is_start"))
    start = F.col("at") - days * DAY
    starts = rows.select("card_id", start.alias("at"), F.floor(start / DAY).alias("day"), F.lit(None).cast("decimal(18,2)").alias("amount"), "auth_id", F.lit(True).alias("is_start"))
    whole_days = Window.partitionBy("card_id").orderBy("day").rangeBetween(1 - days, -1)
    between = own.groupBy("card_id", "day").agg(F.max("amount").alias("amount")).select(
        "card_id", (F.col("day") * DAY - 1).alias("at"), "day", F.max("amount").over(whole_days).alias("amount"),
        F.lit(None).cast("long").alias("auth_id"), F.lit(False).alias("is_start"))
    day = Window.partitionBy("card_id", "day")
    before = F.max("amount").over(day.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    rest_of_day = F.max("amount").over(day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0))
    found = own.unionByName(starts).unionByName(between).select("auth_id", F.when(F.col("is_start"), rest_of_day).otherwise(before).alias("amount"))
    return found.where("auth_id is not null").groupBy("auth_id").agg(F.max("amount").alias("largest"))


def _history_by_day(rows: DataFrame, days: int, merchant_days: int) -> DataFrame:
    """Sums and largest amount before each request, with the days of a card in different tasks."""
    own = _own_sums()
    no_id, no_time = F.lit(None).cast("long").alias("auth_id"), F.lit(None).cast("long").alias("last_at")
    enter = rows.select("card_id", "at", "auth_id", F.col("at").alias("last_at"), *_changes(own))
    leave = rows.select("card_id", (F.col("at") + days * DAY).alias("at"), no_id, no_time, *_changes({c: -v for c, v in own.items() if c != "total"}))
    values = _value_changes(rows, days, merchant_days)
    values = values.select("card_id", "at", no_id, no_time, *_changes({c: F.col(c) for c in values.columns if c in _SUMS}))
    events = enter.unionByName(leave).unionByName(values).withColumn("span", F.floor(F.col("at") / DAY))
    events = _with_past(events, ["card_id"], _SUMS, ["last_at"])
    return _sums_before(events, ["card_id", "span"]).join(_largest_amounts(rows, days), "auth_id")


def card_history_features(auths: DataFrame, days: int = 30, merchant_days: int = 7, busy_card: int = BUSY_CARD) -> DataFrame:
    """One row per request with statistics over the same card's requests of the ``days`` before it.

    The window starts exactly ``days`` days before the request and ends right before it, so requests at the same instant
    do not see each other; merchants are counted over ``merchant_days``, and ``txn_count_total`` and
    ``days_since_last_txn`` use the card's whole past. Missing values take no part. Without values to use, counts are 0 and the rest
    is NULL. ``busy_card`` changes how the work is spread, not the result.
    """
    checkpoint_dir(auths.sparkSession)
    busy = auths.groupBy("card_id").count().where(F.col("count") >= busy_card).orderBy(F.desc("count"), "card_id").limit(MOST_BUSY)
    busy = busy.select("card_id", F.lit(True).alias("busy")).checkpoint(eager=True)
    rows = distinct_auths(auths).select(
        "auth_id", "card_id", F.unix_micros("requested_at").alias("at"), "amount", "approved", "device_id", "merchant_id", "merchant_country", "mcc")
    tasks = auths.count() // TASK_REQUESTS + 1
    if busy.isEmpty():
        found = _history_by_card(rows.repartition(tasks, "card_id"), days, merchant_days)
    else:
        rows = rows.join(F.broadcast(busy), "card_id", "left").checkpoint(eager=True)
        found = _history_by_card(rows.where("busy is null").drop("busy").repartition(tasks, "card_id"), days, merchant_days).unionByName(
            _history_by_day(rows.where("busy").drop("busy"), days, merchant_days))

    n = F.col("amounts")
    variance = (n * F.col("squares") - F.col("cents") * F.col("cents")).cast("double") / F.nullif(n * (n - 1), F.lit(0))
    entropy = F.log2(F.nullif("codes", F.lit(0))) - F.col("spread") / 2**_UNIT_BITS / F.nullif("codes", F.lit(0))
    return found.select(
        "auth_id", F.col("card_id").alias("card_id"),  # a new column, so that results over the same requests can be compared
        half_up(F.col("cents"), 2, n, 2).cast("decimal(18,2)").alias("mean_amount_30d"),
        F.round(F.sqrt(variance) / 100, 2).cast("decimal(18,2)").alias("std_amount_30d"),
        F.col("largest").alias("max_amount_30d"),
        half_up(F.col("declined"), 0, F.col("known"), 4).cast("decimal(10,4)").alias("decline_rate_30d"),
        F.col("devices").cast("int").alias("device_diversity_30d"),
        F.round(entropy, 4).cast("decimal(10,4)").alias("mcc_entropy_30d"),
        F.col("total").cast("int").alias("txn_count_total"),
        F.col("merchants").cast("int").alias("distinct_merchants_7d"),
        F.col("countries").cast("int").alias("distinct_countries_30d"),
        F.floor((F.col("at") - F.col("last_at")) / DAY).cast("int").alias("days_since_last_txn"),
    )
