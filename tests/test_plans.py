"""Plan checks: filters and columns reach the scan, no Cartesian products, Python only in
the ledger replays, and market windows split hot keys by time bucket."""

import pytest

from keelson.plans import banking, market, profiling, retail


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_is_pruned(spark, sf001):
    text = plan_text(banking.loans_large_job(spark, sf001))
    assert "ReadSchema: struct<loan_amount:decimal(10,2)>" in text or "ReadSchema: struct<loan_amount:decimal(18,2)>" in text


@pytest.mark.parametrize(
    "job",
    [
        market.trade_moving_average_job,
        market.prior_day_close_job,
        market.trades_with_latest_quote_job,
        retail.top_product_purchases_job,
        retail.order_frequency_job,
        profiling.histogram_job,
        profiling.quality_report_job,
    ],
)
def test_no_cartesian_product_or_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_market_windows_are_bucketed(spark, sf001):
    from keelson.operators import market as M

    corrected = M.corrected_events(market.market_events(spark, sf001))
    text = plan_text(M.quote_analytics(corrected))
    assert "_bk" in text and "_b" in text


def test_quote_analytics_shuffles_the_moving_average_once(spark, sf001):
    """Over stored corrections, the as-of join and its per-bucket carry table both read the
    trades with their moving average; the shuffle behind that window must run once and be
    reused."""
    from keelson.operators import market as M
    from keelson.session import fresh_path

    stored = fresh_path(spark, "plan_test_corrected")
    market.end_of_day_load(market.market_events(spark, sf001), stored)
    df = M.quote_analytics(market.read_corrected(spark, stored))
    df.collect()
    final_plan = plan_text(df).split("== Initial Plan ==")[0]
    bucket_lines = [line for line in final_plan.splitlines() if "_bk" in line]
    reused = [line for line in bucket_lines if "ReusedExchange" in line]
    shuffles = [line for line in bucket_lines if "Exchange hashpartitioning(" in line and line not in reused]
    assert len(shuffles) == 1 and len(reused) == 1


def test_trade_analytics_moves_and_sorts_the_trades_once(spark, sf001):
    """Every measure comes from one shuffle and sort by symbol and time bucket; two more
    shuffles have a row per bucket."""
    from keelson.operators import market as M
    from keelson.session import stored

    trades = stored(M.sized_trades(market.market_events(spark, sf001)), "plan_test_trades")
    initial_plan = plan_text(M.trade_analytics(trades))
    shuffles = [line for line in initial_plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(shuffles) == 3 and len([line for line in shuffles if "_bk" in line]) == 1
    above_the_trades = initial_plan.split("Exchange hashpartitioning(")[0]
    assert above_the_trades.count("Window [") == 3 and above_the_trades.count("Sort [") == 1
