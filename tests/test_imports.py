"""Loads that must keep every value as it is, and reports on what was loaded."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from keelson.operators import profiling as P
from keelson.plans.banking import import_statements
from keelson.plans.market import quote_load, trade_analytics
from keelson.sources.files import scan_csv_inferred
from keelson.streaming.payments import payment_totals, parse_payments, route, threshold_rule

LINES = "file_path string, line_no long, line string"


def test_statements_keep_every_value(spark, tmp_path):
    # A statement file made up for the test, with awkward text.
    (tmp_path / "a.csv").write_bytes(
        b' WITHDRAWAL AMT ,Account No,TXN SEQ,DEPOSIT AMT,Txn Date,VALUE DATE,TRANSACTION DETAILS,CHQ.NO,Balance Amt\n'
        b'10.50,007,1,,2026-01-02,31-Feb-26,"say ""hi"", \\ and\r\n go ",,1.00\n'
        b',008,2,12345678901234.25,,, x ,"",-3\n'
    )
    out = str(tmp_path / "table")
    got = [tuple(r) for r in import_statements(spark, str(tmp_path / "a.csv"), out).orderBy("txn_seq").collect()]
    assert got == [
        (1, "007", dt.date(2026, 1, 2), 'say "hi", \\ and\r\n go ', None, "31-Feb-26", D("10.50"), None, D("1.00")),
        (2, "008", None, " x ", "", None, None, D("12345678901234.25"), D("-3.00")),
    ]
    with pytest.raises(AnalysisException):
        import_statements(spark, str(tmp_path / "a.csv"), out)
    assert import_statements(spark, str(tmp_path / "a.csv"), out, replace=True).count() == 2


def test_inferred_types_alter_nothing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,code,price,day\n1,007,1.50,2026-01-02\n,12,2.25,\n")
    rows = scan_csv_inferred(spark, str(tmp_path / "a.csv"))
    assert dict(rows.dtypes) == {"n": "int", "code": "string", "price": "string", "day": "date"}
    assert [tuple(r) for r in rows.collect()] == [(1, "007", "1.50", dt.date(2026, 1, 2)), (None, "12", "2.25", None)]


def test_quote_load_replaces_the_whole_table(spark, tmp_path):
    head = "quote_id,quote_date,symbol,exchange,quote_time,bid_pr,bid_size,ask_pr,ask_size\n"
    row = "%s,%s,0700,X,2026-03-02 10:00:00.000001,1.10,5,1.20,6\n"
    files = [row % (1, "2026-03-02") * 2 + row % ("", "2026-03-02") + row % (2, ""), row % (3, "2026-03-03")]
    for i, lines in enumerate(files):
        (tmp_path / f"{i}.csv").write_text(head + lines)
    table, before, after = quote_load(spark, str(tmp_path / "0.csv"), str(tmp_path / "table"))
    assert {(r.quote_id, str(r.quote_date), r.symbol) for r in table.collect()} == {(1, "2026-03-02", "0700"), (2, "None", "0700")}
    assert (before["total_rows"], before["duplicate_rows"], before["null_counts"]["quote_id"], after["total_rows"]) == (4, 1, 1, 2)
    table, _, _ = quote_load(spark, str(tmp_path / "1.csv"), str(tmp_path / "table"))
    assert [r.quote_id for r in table.collect()] == [3]


def test_payment_totals(spark):
    # Payments made up for the test.
    text = '{"source": "a", "target": "b", "amount": %s, "currency": "%s"}'
    hour, bad = "payments/x/2026-03-02/0959.json", "payments/x/2026-03-02/0975.json"
    lines = [(hour, 1, text % (5, "eur")), (hour, 2, text % (300, "EUR")), (hour, 3, "{"), (bad, 1, text % (1, " eur"))]
    routed = route(parse_payments(spark.createDataFrame(lines, LINES)), threshold_rule())
    nine = dt.datetime(2026, 3, 2, 9)
    assert {tuple(r) for r in payment_totals(routed).collect()} == {
        (nine, "EUR", 2, D("305.00"), 1), (nine, None, 1, D("0.00"), 1), (None, " EUR", 1, D("1.00"), 0)
    }


def test_trade_analytics_of_some_dates(spark, tmp_path):
    kinds = "trade_id long, trade_date date, symbol string, exchange string, trade_time timestamp_ntz, price decimal(10,2), size int"
    days = [dt.datetime(2026, 3, d, 10) for d in (2, 3)]
    trades = spark.createDataFrame([(i, t.date(), "A", "X", t, D(i + 1), 1) for i, t in enumerate(days)], kinds)
    quotes = spark.createDataFrame([], "quote_id long, symbol string, quote_time timestamp_ntz, bid_pr decimal(10,2), ask_pr decimal(10,2)")
    out = str(tmp_path / "out")
    assert trade_analytics(trades, quotes, out).count() == 2
    assert trade_analytics(trades.limit(0), quotes, out, [days[1].date()]).count() == 0
    assert [r.trade_id for r in spark.read.parquet(out).collect()] == [0]


def test_profiles_of_a_small_table(spark):
    rows = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (2, "b", 3.0), (None, "b", 4.0)], "n int, t string, x double")
    assert [tuple(r) for r in P.null_profile(rows).collect()] == [("n", "int", 1, 3), ("t", "string", 1, 3), ("x", "double", 0, 4)]
    assert [tuple(r) for r in P.column_cardinality(rows).collect()] == [("n", 2), ("t", 2), ("x", 4)]
    assert P.select_by_type(rows).columns == ["n", "x"] and P.select_by_type(rows, "text").columns == ["t"]
    got = {r["column_name"]: r for r in P.describe_numeric_approx(rows).collect()}
    assert (got["x"]["count"], got["x"]["mean"], got["x"]["min"], got["x"]["max"]) == (4, 2.5, 1.0, 4.0)
    assert [got["x"][q] for q in ("q25", "q50", "q75")] == [1.0, 2.0, 3.0]
