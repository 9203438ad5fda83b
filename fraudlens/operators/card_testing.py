"""Cards tried out with several small payments in quick succession and then used for a large one.

Small payments are counted per card in steps of time before they are put in order (see
:mod:`fraudlens.operators.series`), and large ones are summed up per day. A card with very many requests is thus spread over
tasks by step and by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.measures import half_up
from fraudlens.operators.card_history import DAY, distinct_auths
from fraudlens.operators.series import series_starts

_MINUTE = 60_000_000


def _test_runs(tests: DataFrame, pause: int, least: int) -> DataFrame:
    """``card_id, first, last, tests``: each card's small payments without a longer pause, ``least`` at least."""
    steps = tests.groupBy("card_id", F.floor(F.col("at") / pause).alias("step")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("tests"))
    runs = series_starts(steps, "card_id", pause).groupBy("card_id", "series_start")
    return runs.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("tests").alias("tests")).where(F.col("tests") >= least)


def small_payments(auths: DataFrame, most: int) -> DataFrame:
    """``auth_id, card_id, at, amount`` of approved requests of at most ``most``, each once."""
    small = auths.where(F.col("approved") & (F.col("amount") <= most))
    return distinct_auths(small.select("auth_id", "card_id", F.unix_micros("requested_at").alias("at"), "amount"))


def _with_next(runs: DataFrame, large: DataFrame, days: int) -> DataFrame:
    """``runs`` with the card's first large payment (``hit``) later than each run's end: on the same day, or else on one of the next ``days``."""
    day = F.floor(F.col("at") / DAY).alias("day")
    large = large.select("card_id", "at", day, F.struct("at", "auth_id", "amount").alias("hit"))
    ends = runs.select("card_id", F.col("last").alias("at"), F.struct("first", "last", "tests").alias("run")).select("*", day)
    no_run, no_hit = F.lit(None).cast(ends.schema["run"].dataType).alias("run"), F.lit(None).cast(large.schema["hit"].dataType).alias("hit")
    by_day = large.select("card_id", "day", "hit").unionByName(ends.select("card_id", "day", no_hit)).groupBy("card_id", "day").agg(F.min("hit").alias("hit"))
    next_days = F.min("hit").over(Window.partitionBy("card_id").orderBy("day").rangeBetween(1, days))
    later = by_day.select("card_id", ((F.col("day") + 1) * DAY).alias("at"), "day", next_days.alias("hit"), no_run)
    events = large.select("*", no_run).unionByName(ends.select("*", no_hit)).unionByName(later)
    after = Window.partitionBy("card_id", "day").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    return events.select("card_id", "run", F.min("hit").over(after).alias("hit")).where("run is not null")


def card_testing_sequences(auths: DataFrame, test_amount: int = 20, pause_minutes: int = 60, least_tests: int = 3,
                           cashout_amount: int = 100, within_days: int = 7) -> DataFrame:
    """One row per run of tests that a cash-out follows.

    A run is a longest possible chain of a card's approved requests of at most ``test_amount``, each at most ``pause_minutes`` after
    the one before; larger requests in between don't break it. Its cash-out is the card's first approved request of at
    least ``cashout_amount`` made after the run and at most ``within_days`` days later. Runs may share one.
    """
    runs = _test_runs(small_payments(auths, test_amount), pause_minutes * _MINUTE, least_tests)
    large = auths.where(F.col("approved") & (F.col("amount") >= cashout_amount))
    large = distinct_auths(large.select("auth_id", "card_id", F.unix_micros("requested_at").alias("at"), "amount"))
    found = _with_next(runs, large, within_days)
    found = found.where(F.col("hit.at") <= F.col("run.last") + within_days * DAY)
    return found.select(
        "card_id", F.timestamp_micros("run.first").alias("first_test_at"), F.timestamp_micros("run.last").alias("last_test_at"), "run.tests",
        F.col("hit.auth_id").alias("cashout_auth_id"), F.timestamp_micros("hit.at").alias("cashout_at"), F.col("hit.amount").alias("cashout_amount"))


def compromised_merchants(auths: DataFrame, exposed_days: int = 30, test_amount: int = 20, pause_minutes: int = 60, least_tests: int = 3) -> DataFrame:
    """One row per merchant that cards visited in the ``exposed_days`` before they were first tested.

    ``lift`` says how much more frequent the merchant is among tested cards (``tested_cards`` of all of them) than among all cards
    with visits: where numbers were stolen, it is high. A card counts once per merchant, however often it visits.
    """
    runs = _test_runs(small_payments(auths, test_amount), pause_minutes * _MINUTE, least_tests)
    tested = runs.groupBy("card_id").agg(F.min("first").alias("tested_at"))
    at = F.unix_micros("requested_at")
    visits = auths.where("merchant_id is not null").select("card_id", "merchant_id", at.alias("at")).join(tested, "card_id", "left")
    is_exposed = (F.col("at") < F.col("tested_at")) & (F.col("at") >= F.col("tested_at") - exposed_days * DAY)
    exposed_at = F.when(is_exposed, F.col("at"))
    per_card = visits.groupBy("merchant_id", "card_id").agg(F.min(exposed_at).alias("first"), F.max(exposed_at).alias("last"))
    found = per_card.groupBy("merchant_id").agg(
        F.count("first").alias("tested_cards"), F.count(F.lit(1)).alias("cards"), F.min("first").alias("first"), F.max("last").alias("last"))
    all_tested = tested.count()
    all_cards = auths.where("merchant_id is not null").select("card_id").distinct().count()
    lift = half_up(F.col("tested_cards") * all_cards, 0, F.col("cards") * all_tested, 2)
    return found.where("tested_cards > 0").select(
        "merchant_id", "tested_cards", "cards", lift.alias("lift"),
        F.timestamp_micros("first").alias("first_exposed_at"), F.timestamp_micros("last").alias("last_exposed_at"))
