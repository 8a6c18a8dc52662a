"""Streaming jobs: results equal the batch form, and a restart from the checkpoint adds
nothing twice."""

import os
import tempfile

from pyspark.sql import functions as F

from keelson.operators.ledger import account_ledger
from keelson.session import read_table
from keelson.sources.landed import landed_lines
from keelson.streaming import ledger as SL
from keelson.streaming import payments, posts


def _fresh():
    return tempfile.mkdtemp(prefix="keelson-stream-")


def test_stream_ledger_equals_batch_and_survives_restart(spark, sf001):
    root = _fresh()
    out, ck = os.path.join(root, "ops"), os.path.join(root, "ck")
    rows, balances = SL.stream_ledger(spark, sf001, out, ck)
    batch = account_ledger(read_table(spark, sf001, "bank_txns"))
    last = batch.groupBy("account_no").agg(
        F.max(F.struct("txn_seq", "balance_after")).alias("l"),
        F.count_if("accepted").alias("a"),
        F.count_if(~F.col("accepted")).alias("r"),
    ).select("account_no", "l.txn_seq", "l.balance_after", "a", "r")
    assert sorted(map(tuple, balances.collect())) == sorted(map(tuple, last.collect()))
    before = rows.count()
    rows2, _ = SL.stream_ledger(spark, sf001, out, ck)
    assert rows2.count() == before == read_table(spark, sf001, "bank_txns").count()


def test_stream_ledger_rejects_late_operations(spark):
    import pandas as pd

    class State:
        def __init__(self):
            self.exists, self.value = False, None

        @property
        def get(self):
            return self.value

        def update(self, v):
            self.exists, self.value = True, v

    state = State()
    first = pd.DataFrame({"txn_seq": [1, 3], "op": ["deposit", "deposit"], "amount_cents": [100, 50],
                          "amount_null": [False, False]})
    out1 = next(SL._apply_with_state(("A",), iter([first]), state))
    assert list(out1["balance_cents"]) == [100, 150]
    late = pd.DataFrame({"txn_seq": [2, 4], "op": ["deposit", "withdraw"], "amount_cents": [7, 20],
                         "amount_null": [False, False]})
    out2 = next(SL._apply_with_state(("A",), iter([late]), state))
    assert list(out2["reason"]) == ["late", None] and list(out2["balance_cents"]) == [150, 130]
    assert state.value == (130, 4)


def test_payment_stream_routes_every_line_once(spark, sf001):
    root = _fresh()
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    routed = payments.stream_fraud_routing(spark, sf001, out, ck)
    lines = landed_lines(spark, sf001, "payments/")
    batch = payments.route(payments.parse_payments(lines), payments.threshold_rule())
    assert sorted(map(tuple, routed.collect())) == sorted(map(tuple, batch.collect()))
    assert {d for d in os.listdir(out) if d.startswith("topic=")} == {"topic=valid", "topic=suspicious"}
    again = payments.stream_fraud_routing(spark, sf001, out, ck)
    assert again.count() == lines.count()


def test_posts_stream_matches_batch(spark, sf001):
    root = _fresh()
    table = posts.stream_posts(spark, sf001, os.path.join(root, "t"), os.path.join(root, "ck"))
    batch = posts.project_posts(landed_lines(spark, sf001, "posts/"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, batch.collect()))
    assert table.where(F.col("created_at").isNull()).count() == 0


def test_payment_totals_survive_a_restart(spark, odd, tmp_path):
    where = (odd, str(tmp_path / "totals"), str(tmp_path / "checkpoint"))
    first = sorted(map(str, payments.stream_payment_totals(spark, *where).collect()))
    assert sorted(map(str, payments.stream_payment_totals(spark, *where).collect())) == first
    lines = landed_lines(spark, odd, "payments/")
    batch = payments.payment_totals(payments.route(payments.parse_payments(lines), payments.threshold_rule()))
    assert sorted(map(str, batch.collect())) == first and first
