"""Rows that are easy to lose: large JSON numbers, quoted names, numeric tickers, reloads."""

import csv
import datetime as dt
import glob
import tempfile
import time

import pytest
from keelson.functions.dates import previous_trading_day
from keelson.operators.profiling import correlation_matrix
from keelson.plans import market
from keelson.plans.market import end_of_day_load
from keelson.session import read_table
from keelson.sources.files import scan_table, sink_replace_partitions
from keelson.sources.textfiles import parse_sale_lines
from keelson.streaming.ledger import stream_ledger_job
from keelson.streaming.payments import parse_payments, stream_fraud_routing_job
from keelson.streaming.posts import stream_posts_job
from pyspark.sql import functions as F

LINES = "file_path string, line_no long, line string"


def test_many_holidays(spark):
    holidays = {dt.date(2026, 1, 1) + dt.timedelta(days=12 * i) for i in range(30)} | {dt.date(2026, 3, 5), dt.date(2026, 3, 6)}
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(365)]
    began = time.perf_counter()
    got = dict(spark.createDataFrame([(d,) for d in days], "d date").select("d", previous_trading_day(F.col("d"), holidays)).collect())
    assert time.perf_counter() - began < 10
    for day in days:
        want = day - dt.timedelta(days=1)
        while want in holidays or want.weekday() > 4:
            want -= dt.timedelta(days=1)
        assert got[day] == want


def test_quotes_and_backslashes_in_ticket_names(spark):
    names = {'"The ""Big"" Show"': 'The "Big" Show', '"Ends in \\"': "Ends in \\", "Plain": "Plain"}
    lines = [("t", i + 2, f"{i},2026-01-01,7,{n},2026-02-01,music,Rome,5,10.50,2") for i, n in enumerate(names)]
    got = {r.event_name: r.num_tickets for r in parse_sale_lines(spark.createDataFrame(lines, LINES)).collect()}
    assert got == dict.fromkeys(names.values(), 2)


def bar_lines(spark, bars):
    rows = [(f"bars/{d}/{s}_data.csv", i, f"{d} 09:3{i}:00-04:00,1,2,1,{1 + i},10") for d, s in bars for i in (2, 3)]
    return spark.createDataFrame(rows, LINES).repartition(4)


def test_small_steps_still_correlate(spark):
    rows = spark.createDataFrame([(1 + i * 1e-9, float(i * i), 4.0) for i in range(50)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(rows).collect()}
    assert abs(got["a", "b"] - 0.967) < 0.01 and got["a", "c"] is None and got["b", "c"] is None


def test_failed_load_leaves_the_old_day(spark):
    folder = tempfile.mkdtemp() + "/table"
    old = spark.createDataFrame([(1, "2026-03-02"), (2, "2026-03-03")], "v int, day string")
    sink_replace_partitions(old, folder, ["day"])
    broken = old.withColumn("v", F.when(F.col("v") == 1, F.raise_error(F.lit("lost file"))).otherwise(9))
    loaded = [{"day": "2026-03-02"}, {"day": "2026-03-03"}]
    with pytest.raises(Exception, match="lost file"):
        sink_replace_partitions(broken, folder, ["day"], loaded)
    assert {tuple(r) for r in scan_table(spark, folder, old.schema).collect()} == {(1, "2026-03-02"), (2, "2026-03-03")}
    sink_replace_partitions(old.where("v = 2"), folder, ["day"], loaded)
    assert {tuple(r) for r in scan_table(spark, folder, old.schema).collect()} == {(2, "2026-03-03")}


@pytest.mark.parametrize(
    "job",
    [
        market.end_of_day_load_job,
        market.prior_day_close_job,
        market.trades_with_latest_quote_job,
        market.quote_analytics_job,
        market.daily_load_job,
        market.trade_analytics_job,
        market.market_day_report_job,
        market.trade_minute_bars_job,
        stream_fraud_routing_job,
        stream_posts_job,
        stream_ledger_job,
    ],
)
def test_tables_without_rows(spark, odd, job, tmp_path):
    for table in ("market_events", "landed_lines", "bank_txns"):
        read_table(spark, odd, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert job(spark, str(tmp_path)).collect() == []
