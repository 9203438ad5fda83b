"""Card histories, velocity alerts and sessions over authorisation requests made up for the tests."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from helpers import START, auth
from pyspark.sql import functions as F

from fraudlens.operators import card_history
from fraudlens.sources.tables import AUTHS_SCHEMA
from fraudlens.streaming import auth_stream

def test_a_card_sees_what_lies_before_each_request(spark):
    rows = [
        auth(1, 0), auth(1, 0),  # delivered twice
        auth(2, 0, device=None, amount=None, approved=None, merchant=None, mcc=None, country=None),  # the same instant as the first one
        auth(3, 24, merchant="n", mcc="2", amount="20.01", approved=False), auth(4, 24 * 30, device="e"), auth(5, 24 * 30 + 0.001), auth(6, 24 * 90),
    ]
    for busy_card in (1, 1000):
        found = card_history.card_history_features(spark.createDataFrame(rows, AUTHS_SCHEMA), busy_card=busy_card)
        got = {r.auth_id: tuple(r)[2:] for r in found.collect()}
        nothing = (None, None, None, None, 0, None, 0, 0, 0, None)
        ten, more = Decimal("10.00"), Decimal("20.01")
        assert got[1] == got[2] == nothing
        assert got[3] == (ten, None, ten, Decimal("0.0000"), 1, Decimal("0.0000"), 2, 1, 1, 1)
        # Exactly 30 days after the first request, it still counts; a moment later it does not.
        assert got[4] == (Decimal("15.01"), Decimal("7.08"), more, Decimal("0.5000"), 1, Decimal("1.0000"), 3, 0, 1, 29)
        assert got[5] == (Decimal("15.01"), Decimal("7.08"), more, Decimal("0.5000"), 2, Decimal("1.0000"), 4, 1, 1, 0)
        assert got[6][:3] == (None, None, None) and got[6][6:] == (5, 0, 0, 59)


def test_a_busy_card_is_spread_over_days(spark, sf001):
    """However a card's history is cut into days, its statistics stay the same."""
    auths = spark.read.parquet(os.path.join(sf001, "card_auths.parquet"))
    whole, cut = (card_history.card_history_features(auths, busy_card=n) for n in (10**9, 1))
    assert whole.exceptAll(cut).isEmpty() and cut.exceptAll(whole).isEmpty()


def test_missing_values_change_nothing_about_how_cards_are_spread(spark):
    """Some cards are spread by day and some aren't; unknown cards and values count alike in both."""
    pick = random.Random(7)
    rows = [auth(i, pick.randrange(1200), card=pick.choice([1, 1, 1, 2, 3]), device=pick.choice(["d", "e", None]), merchant=pick.choice(["m", "n", None]),
                 country=pick.choice(["FR", None]), mcc=pick.choice(["1", "2", None]), amount=pick.choice(["5.00", "7.50", None])) for i in range(200)]
    auths = spark.createDataFrame(rows, AUTHS_SCHEMA).withColumn("card_id", F.expr("if(auth_id % 23 = 0, null, card_id)"))
    whole, mixed, cut = (card_history.card_history_features(auths, busy_card=n) for n in (10**9, 60, 1))
    for other in (mixed, cut):
        assert other.count() == 200 and whole.exceptAll(other).isEmpty()


def test_a_request_without_a_time_only_adds_to_the_total(spark):
    auths = spark.createDataFrame([auth(1, 0), auth(2, 5)], AUTHS_SCHEMA).withColumn("requested_at", F.expr("if(auth_id = 1, null, requested_at)"))
    found = {r.auth_id: tuple(r)[2:] for r in card_history.card_history_features(auths).collect()}
    assert found[2] == (None, None, None, None, 0, None, 1, 0, 0, None)


def test_requests_are_shuffled_to_their_card_once(spark):
    """Besides that, only what finds repeated deliveries is shuffled."""
    found = card_history.card_history_features(spark.createDataFrame([auth(1, 0), auth(2, 5)], AUTHS_SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and "Join" not in plan


def _landed(spark, folder: str, rows: list, part: int) -> None:
    spark.createDataFrame(rows, AUTHS_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{part}"))


@pytest.mark.parametrize("order", ["in order", "any order"])
def test_streams_do_not_depend_on_arrival(spark, scratch, order):
    burst = [auth(100 + i, 50 + i / 100, card=i % 3, approved=i % 2 == 0) for i in range(12)]
    steady = [auth(1000 + i, i, device="steady", channel=None) for i in range(200)]
    joined = [auth(300, 80, device="j"), auth(301, 81, device="j"), auth(302, 80.5, device="j", delay=70.0)]  # the late one connects the others
    left_out = [auth(400, 50.2, delay=73.0), auth(401, 50.2, delay=-0.1), auth(402, 50.2, device=None)]
    rows = sorted(burst + steady + joined + left_out + burst[:2], key=lambda r: r[3])
    if order == "any order":
        random.Random(4).shuffle(rows)
    landing, parts = os.path.join(scratch, "landing"), 3
    for part in range(parts):  # a run after each landing, so every one is a restart
        _landed(spark, landing, rows[part * len(rows) // parts : (part + 1) * len(rows) // parts], part)
        glob = os.path.join(landing, "part*")
        alerts = auth_stream.channel_velocity_alerts(spark, glob, os.path.join(scratch, "alerts"))
        sessions = auth_stream.device_sessions(spark, glob, os.path.join(scratch, "sessions"))
    assert [(r.device_id, r.txn_count, r.trailing_avg) for r in alerts.collect()] == [("d", 12, 0.0)]
    found = {(r.device_id, r.session_start.astimezone(dt.timezone.utc)): tuple(r)[3:] for r in sessions.collect()}
    assert found[("d", START + dt.timedelta(hours=50))] == (12, 6, 3) and found[("j", START + dt.timedelta(hours=80))] == (3, 0, 1) and len(found) == 202
