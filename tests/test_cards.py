"""Card jobs against reference SQL, and busy cards cut into hours."""

from __future__ import annotations

import random

import pytest

from tests.oracle import assert_matches
from txnscore.operators.exposure import exposed_cards
from txnscore.operators.velocity import card_activity
from txnscore.plans import cards
from txnscore.plans import cards_sql as SQL

PAYMENTS = "txn_id long, card_id long, Time double, Amount double"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_velocity_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(cards.card_velocity_features(spark, base), base, SQL.CARD_VELOCITY_FEATURES)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_compromised_merchants_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches(cards.compromised_merchants(spark, base), base, SQL.COMPROMISED_MERCHANTS)


def test_payments_after_the_first_fraud_expose_nothing(spark):
    rows = [(1, 10, 1.0, 0), (1, 10, 2.0, 0), (1, 11, 3.0, 1), (1, 12, 4.0, 0), (2, 10, 9.0, None), (2, 12, 1.0, 0), (3, None, 5.0, 1), (3, 12, 5.0, 0), (None, 12, 1.0, 1), (4, 13, None, 1)]
    got = exposed_cards(spark.createDataFrame(rows, "card_id long, merchant_id long, Time double, Class int")).collect()
    assert sorted(map(tuple, got)) == [(10, 2, 1, 0.5, 1.0), (12, 1, 0, 0.0, 0.0)]


@pytest.fixture(scope="module")
def payments() -> list[tuple]:
    """Card 1 has a third of all rows; some rows have no card, time or amount."""
    draw = random.Random(4)
    rows = [(i, 1 if i % 3 else draw.randrange(2, 60), float(draw.randrange(250_000)), draw.choice([0.1, 0.2, 12.34, -5.0, None, float("nan"), 1e9])) for i in range(3000)]
    return rows + [(3000, None, 5.0, 1.0), (3001, 1, None, 1.0), (3002, 1, float("inf"), 1.0), (3003, 1, rows[1][2], 1.0), (3004, 1, 300_000.5, 1.0)]


def by_hand(payments: list[tuple]) -> dict:
    known = [r for r in payments if r[1] is not None and r[2] is not None and r[2] < float("inf")]
    out = {r[0]: (r[1], None, None, None, None) for r in payments}
    for txn, card, time, _ in known:
        past = [(t, a) for _, c, t, a in known if c == card and t < time]
        day = [a for t, a in past if t >= time - 86400]
        out[txn] = (card, sum(t >= time - 3600 for t, _ in past), len(day), round(sum(a for a in day if a is not None and a == a), 2),
                    time - max(t for t, _ in past) if past else None)
    return out


def test_busy_cards_spread_and_agree(spark, payments):
    rows = spark.createDataFrame(payments, PAYMENTS).repartition(7)
    want = by_hand(payments)
    for busy in (10**6, 500, 1):  # no busy cards, one, all
        got = {r[0]: tuple(r)[1:] for r in card_activity(rows, busy).collect()}
        assert got == want
    hours = {int(r[2] // 3600) for r in payments if r[1] == 1 and r[2] is not None and r[2] < 1e9}
    assert len(hours) > 60  # card 1 is shared out by these


def test_later_payments_change_nothing(spark, payments):
    half = [r for r in payments if r[2] is not None and r[2] < 100_000]
    before = card_activity(spark.createDataFrame(half, PAYMENTS), 500)
    after = card_activity(spark.createDataFrame(payments, PAYMENTS), 500)
    assert before.exceptAll(after).count() == 0
