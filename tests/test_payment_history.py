"""A user's history up to each payment, against a scan of all payments."""

import datetime as dt
import random

import pytest

from tallyspark.operators.payment_history import first_payments, payment_risk_features

PAYMENTS = ("transaction_id string, user_id string, merchant_id string, amount double, location string, transaction_time timestamp, "
            "timestamp timestamp, partition int, offset long")
DAY = dt.timedelta(hours=24)


def by_hand(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[6:]):
        if r[0] and r[1] and r[5]:
            first.setdefault(r[0], r)
    out = {}
    for r in first.values():
        mine = [o for o in first.values() if o[1] == r[1] and o[5] <= r[5]]
        recent, earlier = [o for o in mine if o[5] > r[5] - DAY], [o for o in mine if o[5] < r[5]]
        out[r[0]] = (len(recent), round(sum(o[3] or 0 for o in recent), 6), len({o[2] for o in recent} - {None}),
                     min(((r[5] - o[5]).total_seconds() for o in earlier), default=None),
                     r[4] is not None and r[4] not in {o[4] for o in earlier})
    return out


@pytest.mark.parametrize("together", [1_000_000, 60])  # with 60, the payments of one user are cut into days
def test_same_as_scanning_all_payments(spark, together):
    rng = random.Random(8)
    start = dt.datetime(2024, 2, 27)
    # Times on whole hours, so that many payments are exactly a day apart or at the same moment.
    rows = [(rng.choice([f"t{i}", f"t{i}", "t5", None]), rng.choice(["hot", "hot", "u1", None]), rng.choice(["m1", "m2", "m3", None]),
             rng.choice([None, 0.1, 0.2, 10.0, -3.5, 1e20]), rng.choice(["Oslo", "oslo", "Rome", None]),
             rng.choice([None, *[start + dt.timedelta(hours=rng.randint(0, 200))] * 9]), start + dt.timedelta(minutes=i), i % 3, i) for i in range(400)]
    got = payment_risk_features(first_payments(spark.createDataFrame(rows, PAYMENTS)), together=together).collect()
    assert len({r.transaction_id for r in got}) == len(got)
    assert {r.transaction_id: (r.payments_24h, round(r.amount_24h, 6), r.merchants_24h, r.seconds_since_previous, r.new_location) for r in got} == by_hand(rows)
