"""Worked examples on small rows built by the tests, including odd rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from keelson.functions.dates import previous_business_day, previous_trading_day
from keelson.operators import ledger as L
from keelson.operators import market as M
from keelson.operators import profiling as P
from keelson.operators import retail as R
from keelson.streaming.payments import parse_payments, route, threshold_rule
from keelson.streaming.posts import parse_post_time

EVENT_DDL = (
    "rec_type string, trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb bigint, "
    "arrival_tm timestamp_ntz, trade_pr decimal(10,2), bid_pr decimal(10,2), bid_size int, ask_pr decimal(10,2), "
    "ask_size int"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


def D(x):
    return Decimal(str(x))


def test_quote_analytics_example(spark):
    fri, mon = dt.date(2020, 8, 7), dt.date(2020, 8, 10)
    arrive = ts("2020-08-10 20:00:00")
    rows = [
        ("T", fri, "S", "X", ts("2020-08-07 15:00:00"), 1, arrive, D("9.00"), None, None, None, None),
        ("T", fri, "S", "X", ts("2020-08-07 16:00:00"), 2, arrive, D("9.50"), None, None, None, None),
        ("T", mon, "S", "X", ts("2020-08-10 10:00:00"), 3, arrive, D("10.00"), None, None, None, None),
        ("T", mon, "S", "X", ts("2020-08-10 10:30:00"), 4, arrive, D("12.00"), None, None, None, None),
        ("T", mon, "S", "X", ts("2020-08-10 10:30:01"), 5, arrive, D("11.00"), None, None, None, None),
        ("Q", mon, "S", "X", ts("2020-08-10 09:59:00"), 6, arrive, None, D("9.90"), 1, D("10.10"), 1),
        ("Q", mon, "S", "X", ts("2020-08-10 10:30:00"), 7, arrive, None, D("11.90"), 1, D("12.10"), 1),
        ("Q", mon, "S", "X", ts("2020-08-10 12:00:00"), 8, arrive, None, D("10.90"), 1, D("11.10"), 1),
    ]
    events = spark.createDataFrame(rows, EVENT_DDL)
    for bucket in (30, 60, 1440):
        out = M.quote_analytics(M.corrected_events(events), bucket_minutes=bucket).where(F.col("trade_dt") == mon)
        got = {
            r["event_seq_nb"]: (r["last_trade_pr"], r["last_mov_avg_pr"], r["bid_pr_mv"], r["ask_pr_mv"])
            for r in out.collect()
        }
        assert got[6] == (None, None, D("0.40"), D("0.60"))
        assert got[7] == (D("12.00"), 11.0, D("2.40"), D("2.60"))
        assert got[8] == (D("11.00"), 11.5, D("1.40"), D("1.60"))


def test_trades_take_the_latest_earlier_quote(spark):
    day = dt.date(2020, 8, 10)
    arrive = ts("2020-08-10 20:00:00")

    def q(seq, tm, bid, exch="X", sym="S"):
        return ("Q", day, sym, exch, tm and ts(tm), seq, arrive, None, D(bid), 1, D(bid + 0.2), 1)

    def t(seq, tm, pr, exch="X", sym="S"):
        return ("T", day, sym, exch, tm and ts(tm), seq, arrive, D(pr), None, None, None, None)

    rows = [
        t(1, "2020-08-10 09:00:00", 10),  # before any quote: left out
        q(2, "2020-08-10 09:30:00", 9.9),
        q(None, "2020-08-10 09:45:00", 9.8),  # NULL sequence sorts below any number
        q(3, "2020-08-10 09:45:00", 9.7),
        t(4, "2020-08-10 09:45:00", 10.5),  # same instant as two quotes: takes seq 3
        q(5, "2020-08-10 09:50:00", 9.6, exch="Y"),  # other exchange
        t(6, "2020-08-10 12:50:00", 11),  # three hours later: quote carried across buckets
        q(7, None, 9.5),  # unknown time: matches nothing
        t(8, None, 12),
        t(9, "2020-08-10 09:46:00", 13, sym=None),  # NULL symbol never matches
        q(10, "2020-08-10 09:40:00", 9.4, sym=None),
    ]
    events = spark.createDataFrame(rows, EVENT_DDL)
    corrected = M.corrected_events(events)
    for bucket in (30, 60, 1440):
        out = M.trades_asof_quote(M.corrected_trades(corrected), M.corrected_quotes(corrected), bucket)
        got = {r["trade_seq_nb"]: (r["quote_seq_nb"], r["bid_pr"], r["exchange"]) for r in out.collect()}
        assert got == {4: (3, D("9.70"), "X"), 6: (3, D("9.70"), "X")}


def test_corrections_keep_newest_and_ties(spark):
    k = (dt.date(2024, 1, 2), "S", "X", ts("2024-01-02 10:00:00"), 1)
    k2 = (dt.date(2024, 1, 2), "S", "X", ts("2024-01-02 11:00:00"), 2)
    rows = [
        ("T", *k, ts("2024-01-02 10:00:01"), D(10), None, None, None, None),
        ("T", *k, ts("2024-01-02 10:00:02"), D(11), None, None, None, None),
        ("T", *k, ts("2024-01-02 10:00:02"), D(12), None, None, None, None),
        ("T", *k2, None, D(5), None, None, None, None),
        ("T", *k2, None, D(5), None, None, None, None),
    ]
    events = spark.createDataFrame(rows, EVENT_DDL)
    corrected = M.corrected_events(events).collect()
    assert sorted((r["event_seq_nb"], r["trade_pr"]) for r in corrected) == [(1, D(12)), (2, D(5))]
    ties = M.latest_correction_ties(M.project_trades(events.withColumn("partition", F.col("rec_type"))))
    assert sorted(r["trade_pr"] for r in ties.collect()) == [D(11), D(12)]
    # The row-number form keeps one row per key and is idempotent.
    once = M.latest_correction(M.project_trades(events))
    twice = M.latest_correction(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 2


def test_business_and_trading_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(2024, 1, 8),), (dt.date(2024, 1, 7),)], "d date")
    got = df.select(
        previous_business_day(F.col("d")).alias("b"),
        previous_trading_day(F.col("d"), ["2024-01-01"]).alias("t"),
        previous_trading_day(F.col("d"), ["2024-01-05", "2024-01-04"]).alias("t2"),
    ).collect()
    assert got[0]["b"] == dt.date(2024, 1, 1) and got[0]["t"] == dt.date(2023, 12, 29)
    assert got[1]["b"] == dt.date(2024, 1, 5) and got[1]["t2"] == dt.date(2024, 1, 3)
    assert got[2]["b"] == dt.date(2024, 1, 5)


def test_trade_analytics_example(spark):
    day = dt.date(2024, 1, 2)
    rows = [
        (1, day, "S", "X", ts("2024-01-02 10:00:01"), D(10), 100),
        (2, day, "S", "Y", ts("2024-01-02 10:00:02"), D(12), 200),
        (3, day, "S", "X", ts("2024-01-02 10:00:02"), D(11), 100),
    ]
    trades = spark.createDataFrame(
        rows, "trade_id bigint, trade_date date, symbol string, exchange string, trade_time timestamp_ntz, "
        "price decimal(10,2), size int"
    )
    for bucket in (30, 60):
        out = {r["trade_id"]: r for r in M.trade_analytics(trades, bucket_minutes=bucket).collect()}
        assert [out[i]["price_change"] for i in (1, 2, 3)] == [None, D(2), D(-1)]
        assert [out[i]["daily_high"] for i in (1, 2, 3)] == [D(10), D(12), D(12)]
        assert [out[i]["daily_low"] for i in (1, 2, 3)] == [D(10), D(10), D(10)]
        assert [out[i]["cumulative_volume"] for i in (1, 2, 3)] == [100, 400, 400]
        assert all(abs(out[i]["vwap"] - 11.25) < 1e-9 for i in (1, 2, 3))
        assert out[1]["volatility_30m"] is None and abs(out[3]["volatility_30m"] - 1.0) < 1e-9
        assert all(out[i]["open_price"] == D(10) for i in (1, 2, 3))


def test_trade_analytics_of_unknown_and_repeated_values(spark):
    day, symbol = dt.date(2024, 1, 2), None
    rows = [
        (1, day, symbol, "X", None, D(5), 10),
        (2, day, symbol, "X", ts("2024-01-02 10:00:00"), None, 20),
        (3, day, symbol, None, ts("2024-01-02 10:00:00"), D(7), None),
        (3, day, symbol, None, ts("2024-01-02 10:00:00"), D(7), None),
        (4, day, symbol, "X", ts("2024-01-02 12:00:00"), D(6), 1),
    ]
    trades = spark.createDataFrame(
        rows, "trade_id bigint, trade_date date, symbol string, exchange string, trade_time timestamp_ntz, "
        "price decimal(10,2), size int"
    )
    for bucket in (30, 60, 1440):
        out = M.trade_analytics(trades, bucket_minutes=bucket).select(
            "trade_id", "price_change", "open_price", "daily_high", "daily_low", "cumulative_volume", F.round("vwap", 9)
        )
        vwap = round(56 / 31, 9)
        assert sorted(map(tuple, out.collect()), key=str) == [
            (1, None, D(5), D(5), D(5), None, vwap),
            (2, None, D(5), D(5), D(5), 20, vwap),
            (3, D(0), D(5), D(7), D(5), 20, vwap),
            (3, None, D(5), D(7), D(5), 20, vwap),
            (4, D(-1), D(5), D(7), D(5), 21, vwap),
        ]
    assert M.trade_analytics(trades.limit(0)).count() == 0


def test_trade_analytics_across_buckets(spark):
    # Trades spread over several hours so prefix values cross bucket edges.
    day = dt.date(2024, 1, 2)
    rows = [
        (i, day, "S", "X", dt.datetime(2024, 1, 2, 9, 30) + dt.timedelta(minutes=17 * i), D(10 + (i * 7) % 5), i)
        for i in range(1, 20)
    ]
    trades = spark.createDataFrame(
        rows, "trade_id bigint, trade_date date, symbol string, exchange string, trade_time timestamp_ntz, "
        "price decimal(10,2), size int"
    )
    a = sorted(map(tuple, M.trade_analytics(trades, bucket_minutes=30).collect()))
    b = sorted(map(tuple, M.trade_analytics(trades, bucket_minutes=1440).collect()))
    assert a == b
    by_id = {r[0]: r for r in a}
    prices = [r[5] for r in rows]
    for i in range(1, 20):
        assert by_id[i][10] == max(prices[:i]) and by_id[i][11] == min(prices[:i])
        assert by_id[i][12] == sum(range(1, i + 1))


def test_account_and_card_ledgers(spark):
    ddl = "txn_seq bigint, account_no string, withdrawal_amt decimal(18,2), deposit_amt decimal(18,2)"
    acct = [(1, "A", None, D(100)), (2, "A", None, D(50)), (3, "A", D(30), None), (4, "A", D(500), None),
            (5, "A", None, D(-1)), (6, "A", D(120), None), (7, "A", D(-5), None), (8, "A", None, None),
            (9, "B", D(1), None)]
    out = L.account_ledger(spark.createDataFrame(acct, ddl)).orderBy("txn_seq").collect()
    assert [r["balance_after"] for r in out] == [D(100), D(150), D(120), D(120), D(120), D(0), D(5), D(5), D(0)]
    assert [r["reason"] for r in out][3:5] == ["insufficient_funds", "negative_deposit"]
    assert out[7]["op"] == "invalid" and out[7]["reason"] == "no_amount" and out[7]["amount"] is None
    card = [(1, "C", D(1000), None), (2, "C", None, D(500)), (3, "C", D(4501), None), (4, "C", D(4500), None),
            (5, "C", None, D(6000))]
    out = L.card_ledger(spark.createDataFrame(card, ddl), "5000.00").orderBy("txn_seq").collect()
    assert [r["balance_after"] for r in out] == [D(1000), D(500), D(500), D(5000), D(-1000)]
    assert [r["accepted"] for r in out] == [True, True, False, True, True]


def test_ledger_replay_crosses_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(i, "A" if i % 3 else "B", None if i % 4 else D(3), D(2) if i % 4 else None) for i in range(1, 200)]
        df = spark.createDataFrame(rows, "txn_seq bigint, account_no string, withdrawal_amt decimal(18,2), "
                                   "deposit_amt decimal(18,2)")
        out = {r["txn_seq"]: r["balance_after"] for r in L.account_ledger(df).collect()}
        balances = {}
        for seq, acct, w, d in rows:
            b = balances.get(acct, D(0))
            if d is not None:
                b = b + d
            elif w <= b:
                b = b - w
            balances[acct] = b
            assert out[seq] == b
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_loan_interest(spark):
    from keelson.functions.money import simple_interest

    df = spark.createDataFrame([(D(10000), D(5), 10), (None, D(5), 1)], "a decimal(18,2), r decimal(7,4), t int")
    got = [r[0] for r in df.select(simple_interest(F.col("a"), F.col("r"), F.col("t"))).collect()]
    assert got == [D("5000.000000"), None]


def test_quality_report_example(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    got = {r["column_name"]: tuple(r)[1:] for r in P.quality_report(df).collect()}
    assert got == {"a": (0, 3, 1), "b": (2, 3, 1)}


def test_describe_histogram_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (None, 9.0, 5.0), (3.0, 5.0, 5.0),
                                (4.0, None, 5.0)], "x double, y double, c double")
    d = {r["column_name"]: r for r in P.describe_numeric(df, ["x"]).collect()}
    assert (d["x"]["q25"], d["x"]["q50"], d["x"]["q75"]) == (1.75, 2.5, 3.25)
    h = P.histogram(spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double"), ["v"], 2).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 2]
    hc = P.histogram(df, ["c"], 30).collect()
    assert len(hc) == 30 and sum(r["count"] for r in hc) == 5
    r = {(x["col_a"], x["col_b"]): x["r"] for x in P.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert abs(r[("x", "y")] - 0.981981) < 1e-6 and r[("x", "c")] is None


def test_regular_and_occasional_partition_the_orders(spark):
    rows = [(1,)] * 3 + [(2,)] * 2 + [(None,)] * 3
    df = spark.createDataFrame(rows, "customer_id bigint")
    assert R.regular_customer_orders(df).count() == 3
    assert R.occasional_customer_orders(df).count() == 5


def test_payment_routing(spark):
    # Payment messages made up for the test.
    lines = [("p.json", 1, '{"source": "a", "target": "b", "amount": 199.99, "currency": "usd"}'),
             ("p.json", 2, '{"source": "a", "target": "b", "amount": "200.00", "currency": "USD"}'),
             ("p.json", 3, '{"source": "a", "target": "b", "amount": 1'),
             ("p.json", 4, '{"source": "a", "target": "b", "currency": "USD"}'),
             ("p.json", 5, '{"source": "a", "target": "b", "amount": -5, "currency": "USD"}')]
    df = spark.createDataFrame(lines, "file_path string, line_no bigint, line string")
    got = {r["line_no"]: r for r in route(parse_payments(df), threshold_rule("200.00")).collect()}
    assert [got[i]["topic"] for i in range(1, 6)] == ["valid", "suspicious", "suspicious", "suspicious", "valid"]
    assert got[1]["currency"] == "usd" and got[3]["source"] is None and got[2]["amount"] == D("200.00")


def test_post_time_parsing(spark):
    df = spark.createDataFrame([("Mon Mar 16 05:04:55 +0000 2026",), ("bad",)], "s string")
    assert [r[0] for r in df.select(parse_post_time(F.col("s"))).collect()] == [ts("2026-03-16 05:04:55"), None]


def test_stratified_split_is_exact_and_repeatable(spark):
    rows = [(i % 7, i % 3 == 0) for i in range(1000)] + [(1, None)] * 4 + [(2, True)] * 10
    df = spark.createDataFrame(rows, "x int, label boolean")
    a = P.stratified_split(df, "label", 0.2, 42, buckets=16)
    counts = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    n_true = sum(1 for r in rows if r[1] is True)
    n_false = sum(1 for r in rows if r[1] is False)
    assert counts[(True, "test")] == int(0.2 * n_true + 0.5)
    assert counts[(False, "test")] == int(0.2 * n_false + 0.5)
    assert sum(counts.values()) == n_true + n_false
    b = P.stratified_split(df, "label", 0.2, 42, buckets=16)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _sequential(rows, rule):
    """Brute-force reference: one plain loop per account in txn_seq order."""
    out, state = {}, {}
    for seq, acct, w, d in sorted(rows, key=lambda r: r[0]):
        x = state.get(acct, rule.opening)
        if w is not None and d is None:
            op, amount = rule.debit_op, int(w * 100)
        elif d is not None and w is None:
            op, amount = rule.credit_op, int(d * 100)
        else:
            op, amount = "invalid", 0
        ok, why, x = L._apply(rule, op, amount, x)
        state[acct] = x
        out[seq] = (ok, why, rule.balance(x))
    return out


def test_replay_matches_sequential_on_a_busy_account(spark, tmp_path):
    import random

    # Short batches, so that the account has hundreds of chunks and is overdrawn in most.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    rng = random.Random(7)
    rows = []
    for seq in range(1, 3001):
        acct = "HOT" if rng.random() < 0.8 else rng.choice(["A", "B", "C"])
        r = rng.random()
        if r < 0.45:
            rows.append((seq, acct, D(rng.randint(1, 9000)) / 100, None))
        elif r < 0.9:
            rows.append((seq, acct, None, D(rng.randint(-500, 8000)) / 100))
        else:
            rows.append((seq, acct, None, None))
    ddl = "txn_seq bigint, account_no string, withdrawal_amt decimal(18,2), deposit_amt decimal(18,2)"
    df = spark.createDataFrame(rows, ddl)
    for rule, debit, credit in [(L.ACCOUNT_RULE, "withdraw", "deposit"), (L.card_rule(500000), "charge", "payment")]:
        want = _sequential(rows, rule)
        ops = L.classify_operations(df, debit, credit)
        out = L.replay(ops, rule, str(tmp_path / debit), partitions=16).collect()
        assert len(out) == len(rows)
        for r in out:
            ok, why, bal = want[r["txn_seq"]]
            assert (r["accepted"], r["reason"], r["balance_after"]) == (ok, why, D(bal) / 100)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_stratified_split_with_a_huge_copy_group(spark):
    # One row repeated many times alongside distinct rows; counts must still be exact.
    rows = [(1, True)] * 2500 + [(i, i % 2 == 0) for i in range(2, 402)]
    df = spark.createDataFrame(rows, "x int, label boolean")
    out = P.stratified_split(df, "label", 0.2, 42, buckets=8)
    counts = {(r["label"], r["split"]): r["count"] for r in out.groupBy("label", "split").count().collect()}
    n_true = sum(1 for r in rows if r[1])
    n_false = len(rows) - n_true
    assert counts[(True, "test")] == int(0.2 * n_true + 0.5) and counts[(False, "test")] == int(0.2 * n_false + 0.5)
    assert sum(counts.values()) == len(rows)
    assert out.where("x = 1").count() == 2500


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 7), ("b", 250001), ("c", 0)], "v string, n bigint")
    got = {r["v"]: r["count"] for r in P.expand_counts(df, "n", chunk=100000).groupBy("v").count().collect()}
    assert got == {"a": 7, "b": 250001}
