"""Payments that return to their sender, against trying all trios. All payments are made up for the tests."""

import datetime as dt
import random
from itertools import product

from keelson.operators.payment_rings import payment_rings
from pyspark.sql import functions as F

SCHEMA = "source string, target string, at timestamp_ntz, amount decimal(18,2)"
START = dt.datetime(2026, 3, 2)


def after(minutes):
    return START + dt.timedelta(minutes=minutes)


def test_rings_equal_trying_all_trios(spark):
    rng = random.Random(5)
    accounts = [*"abcdeA", None]
    rows = [(rng.choice(accounts), rng.choice(accounts), rng.choice([None, *map(after, range(0, 600, 20))]), None) for _ in range(130)]
    rows += rows[:10]
    live = [r for r in rows if None not in r[:3]]
    want = [
        (x[0], y[0], z[0], x[2], y[2], z[2])
        for x, y, z in product(live, repeat=3)
        if x[1] == y[0] and y[1] == z[0] and z[1] == x[0] and len({x[0], y[0], z[0]}) == 3
        and x[2] < y[2] < z[2] <= x[2] + dt.timedelta(hours=2)
    ]
    got = [tuple(r)[:6] for r in payment_rings(spark.createDataFrame(rows, SCHEMA), 2).collect()]
    assert sorted(got) == sorted(want) and len(want) > 20


def test_the_limit_is_included(spark):
    rows = [("a", "b", after(1439), 1), ("b", "c", after(1440), 2), ("c", "a", after(1439 + 1440), 3), ("c", "a", after(2880), 4)]
    found = payment_rings(spark.createDataFrame([(*r[:3], None) for r in rows], SCHEMA)).collect()
    assert [(r.account_a, r.third_at) for r in found] == [("a", after(1439 + 1440))]


def test_an_account_with_very_many_partners(spark):
    """50,000 payers and 50,000 payees of one account would make 2.5 billion pairs of payments."""
    n = 50_000
    ids = spark.range(n).select(F.concat(F.lit("p"), "id").alias("other"), F.lit("hub").alias("hub"))
    sent = ids.select("other", "hub", F.lit(after(1)), F.lit(None).cast("decimal(18,2)"))
    paid = ids.select("hub", F.concat(F.lit("q"), "other"), F.lit(after(2)), F.lit(None).cast("decimal(18,2)"))
    back = spark.createDataFrame([("qp7", "p7", after(3), None)], SCHEMA)
    found = payment_rings(back.union(sent).union(paid)).collect()
    assert [(r.account_a, r.account_b, r.account_c) for r in found] == [("p7", "hub", "qp7")]


def test_no_payments(spark):
    assert payment_rings(spark.createDataFrame([], SCHEMA)).collect() == []
