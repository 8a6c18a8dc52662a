"""Market data operators: end-of-day corrections, moving averages, closes, the quote
as-of join and trade analytics.

Every market window is partitioned by trade date as well as symbol (and exchange), so
many days run in one job with the same answers as one day at a time. Windows over a
whole symbol-day use the time-bucketed forms in :mod:`keelson.operators.timeseries`;
whole-day totals are aggregates joined back, which adaptive execution splits when a key
is skewed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.dates import previous_business_day
from keelson.operators.joins import join_groups
from keelson.operators.timeseries import order_key, running_last, trailing_window

RECORD_KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
TRADE_COLUMNS = [*RECORD_KEY, "file_tm", "trade_pr"]
QUOTE_COLUMNS = [*RECORD_KEY, "file_tm", "bid_pr", "bid_size", "ask_pr", "ask_size"]


def _dates_filter(df: DataFrame, dates: Iterable | None, col: str = "trade_dt") -> DataFrame:
    if dates is None:
        return df
    values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    return df.where(F.col(col).isin(*[F.lit(v) for v in values]))


# ---- end-of-day corrections ----------------------------------------------------------


def corrected_events(events: DataFrame, dates: Iterable | None = None) -> DataFrame:
    """Keep the newest version of each trade and quote record.

    Record key: (rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb), NULL parts
    grouping together. The newest version has the greatest arrival_tm (NULL last); ties go
    to the greatest price fields, NULLs last. ``max`` of a struct ordered that way picks it
    (NULL fields compare lowest), so this is one aggregation whose partial step collapses
    repeated versions map-side. ``dates`` limits the trade dates loaded (pushed to the scan).
    """
    ev = _dates_filter(events.where(F.col("rec_type").isin("T", "Q")), dates)
    is_t = F.col("rec_type") == "T"
    is_q = F.col("rec_type") == "Q"
    version = F.struct(
        F.col("arrival_tm").alias("file_tm"),
        F.when(is_t, F.col("trade_pr")).alias("trade_pr"),
        F.when(is_q, F.col("bid_pr")).alias("bid_pr"),
        F.when(is_q, F.col("bid_size")).alias("bid_size"),
        F.when(is_q, F.col("ask_pr")).alias("ask_pr"),
        F.when(is_q, F.col("ask_size")).alias("ask_size"),
    )
    best = ev.groupBy("rec_type", *RECORD_KEY).agg(F.max(version).alias("v"))
    return best.select(
        "rec_type",
        *RECORD_KEY,
        "v.file_tm",
        "v.trade_pr",
        "v.bid_pr",
        "v.bid_size",
        "v.ask_pr",
        "v.ask_size",
    )


def corrected_trades(corrected: DataFrame) -> DataFrame:
    return corrected.where(F.col("rec_type") == "T").select(*TRADE_COLUMNS)


def corrected_quotes(corrected: DataFrame) -> DataFrame:
    return corrected.where(F.col("rec_type") == "Q").select(*QUOTE_COLUMNS)


def project_trades(events: DataFrame) -> DataFrame:
    """Trade events to the trade layout: record key, file_tm (the arrival time) and price."""
    return events.where(F.col("rec_type") == "T").select(*RECORD_KEY, F.col("arrival_tm").alias("file_tm"), "trade_pr")


def latest_correction(df: DataFrame, key: Sequence[str] = RECORD_KEY, newest: str = "file_tm") -> DataFrame:
    """Exactly one row per key: the newest by ``newest`` (NULL last), ties broken by the
    remaining columns, descending. ``row_number() == 1`` lets Spark limit each group before
    the shuffle (window group limit)."""
    rest = [c for c in df.columns if c not in key and c != newest]
    order = [F.col(newest).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_correction_ties(trades: DataFrame, key: Sequence[str] = RECORD_KEY, newest: str = "file_tm") -> DataFrame:
    """Every row tied for the newest ``newest`` per key; rows with NULL ``newest`` dropped.

    The newest time per key is aggregated, stored and joined back, so the rows of a key with
    very many copies are spread over several tasks instead of buffered in one window.
    """
    live = trades.where(F.col(newest).isNotNull())
    newest_per_key = live.groupBy(*key).agg(F.max(newest).alias("_newest"))
    joined = join_groups(live, newest_per_key, key)
    return joined.where(F.col(newest) == F.col("_newest")).drop("_newest")


# ---- moving average, close, as-of ----------------------------------------------------


def trade_moving_average(
    trades: DataFrame, width_minutes: int = 30, bucket_minutes: int = 60, name: str = "mov_avg_pr"
) -> DataFrame:
    """Mean trade_pr over [t - width, t] per (trade_dt, symbol, exchange), trades with a
    price only; same-instant trades share the value."""
    priced = trades.where(F.col("trade_pr").isNotNull())
    return trailing_window(
        priced,
        ["trade_dt", "symbol", "exchange"],
        "event_tm",
        width_minutes,
        {name: lambda v: F.avg(v.cast("double"))},
        "trade_pr",
        bucket_minutes,
    )


def daily_close(trades: DataFrame) -> DataFrame:
    """Close per (trade_dt, symbol, exchange): price of the last priced trade by time, then
    sequence. One aggregation; NULL symbol or exchange pairs are left out."""
    priced = trades.where(
        F.col("trade_pr").isNotNull() & F.col("symbol").isNotNull() & F.col("exchange").isNotNull()
    )
    last = F.max_by("trade_pr", order_key(F.col("event_tm"), F.col("event_seq_nb")))
    return priced.groupBy("trade_dt", "symbol", "exchange").agg(last.alias("close_pr"))


def day_report(corrected: DataFrame, day: dt.date | None) -> DataFrame:
    """One day's price range, close, change from the earlier trades' close, and mean spread.

    ``corrected`` has the day's trades and quotes and the trades of the business day before.
    One row per symbol and exchange with an event that day; rows that lack either are left out.
    """
    today, is_trade = F.col("trade_dt") == F.lit(day).cast("date"), F.col("rec_type") == "T"

    def close(which: Column) -> Column:
        return F.max_by("trade_pr", F.when(which & F.col("trade_pr").isNotNull(), order_key(F.col("event_tm"), F.col("event_seq_nb"))))

    report = corrected.where(F.col("symbol").isNotNull() & F.col("exchange").isNotNull()).groupBy("symbol", "exchange").agg(
        F.count_if(today & is_trade).alias("trades"),
        F.count_if(today & ~is_trade).alias("quotes"),
        F.max(F.when(today, F.col("trade_pr"))).alias("high_pr"),
        F.min(F.when(today, F.col("trade_pr"))).alias("low_pr"),
        close(today).alias("close_pr"),
        close(~today).alias("prior_close_pr"),
        F.avg((F.col("ask_pr") - F.col("bid_pr")).cast("double")).alias("avg_spread"),
    )
    before = F.col("prior_close_pr").cast("double")
    change = F.when(before != 0, (F.col("close_pr") - F.col("prior_close_pr")).cast("double") * 100 / before)
    return report.where(F.col("trades") + F.col("quotes") > 0).select(
        F.lit(day).cast("date").alias("trade_dt"), "symbol", "exchange", "trades", "quotes", "high_pr", "low_pr",
        "close_pr", "prior_close_pr", change.alias("change_pct"), "avg_spread",
    )


def trade_minute_bars(trades: DataFrame) -> DataFrame:
    """Price bars per minute and symbol over all exchanges, from the newest version of each trade.

    Trades without a price or time are left out; minutes without trades have no bar.
    """
    newest = F.max(F.struct("arrival_tm", "trade_pr", "trade_size")).alias("v")
    live = trades.groupBy(*RECORD_KEY).agg(newest).select(*RECORD_KEY, "v.trade_pr", "v.trade_size")
    live = live.where(F.col("trade_pr").isNotNull() & F.col("event_tm").isNotNull())
    seconds = F.make_dt_interval(secs=F.extract(F.lit("SECOND"), F.col("event_tm")))
    order = F.struct("event_tm", "event_seq_nb", "exchange")
    return live.groupBy("trade_dt", "symbol", (F.col("event_tm") - seconds).alias("bar_time")).agg(
        F.min_by("trade_pr", order).alias("open"),
        F.max("trade_pr").alias("high"),
        F.min("trade_pr").alias("low"),
        F.max_by("trade_pr", order).alias("close"),
        F.coalesce(F.sum("trade_size"), F.lit(0)).cast("bigint").alias("volume"),
    )


def prior_day_close(corrected: DataFrame, prior_day=previous_business_day) -> DataFrame:
    """For each (trade_dt, symbol, exchange) with corrected events, the close of the prior
    business day, where that day has one. Both sides are aggregates (one row per pair and
    day), so the join moves no event rows."""
    closes = daily_close(corrected_trades(corrected)).withColumnRenamed("trade_dt", "prior_dt")
    days = (
        corrected.where(F.col("symbol").isNotNull() & F.col("exchange").isNotNull() & F.col("trade_dt").isNotNull())
        .select("trade_dt", "symbol", "exchange")
        .distinct()
        .withColumn("prior_dt", prior_day(F.col("trade_dt")))
    )
    return days.join(closes, ["prior_dt", "symbol", "exchange"]).select(
        "trade_dt", "symbol", "exchange", "prior_dt", "close_pr"
    )


def quote_analytics(
    corrected: DataFrame,
    width_minutes: int = 30,
    bucket_minutes: int = 60,
    missing_close_as_zero: bool = True,
) -> DataFrame:
    """Each corrected quote with its last trade, that trade's moving average and the bid
    and ask movement from the prior business day's close.

    Composes the moving average over corrected trades, the as-of join of quotes to those
    trades, and the left join to the prior day's closes. A missing close counts as 0
    unless ``missing_close_as_zero`` is False.
    """
    trades = trade_moving_average(corrected_trades(corrected), width_minutes, bucket_minutes)
    with_last = quotes_asof_trade(corrected_quotes(corrected), trades, bucket_minutes)
    return quotes_with_prior_close(with_last, daily_close(corrected_trades(corrected)), missing_close_as_zero)


def quotes_asof_trade(quotes: DataFrame, trades: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Backward as-of join: each quote with ``last_trade_pr`` and ``last_mov_avg_pr`` of
    the latest trade at or before it in the same (trade_dt, symbol, exchange).

    Trades and quotes are merged into one timeline ordered by event_tm, trades before
    quotes at the same time, then event_seq_nb; the last trade is a running "last" over
    that order. Both trade values travel in one struct so they always come from the same
    trade. The timeline is split by time bucket with a carry-in per bucket, so a busy
    symbol-day is spread over many tasks and no quote is paired with more than one trade.
    """
    keys = ["trade_dt", "symbol", "exchange"]
    trade_rows = trades.select(
        *keys,
        "event_tm",
        "event_seq_nb",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("timestamp_ntz").alias("file_tm"),
        F.lit(None).cast("decimal(10,2)").alias("bid_pr"),
        F.lit(None).cast("int").alias("bid_size"),
        F.lit(None).cast("decimal(10,2)").alias("ask_pr"),
        F.lit(None).cast("int").alias("ask_size"),
        "trade_pr",
        "mov_avg_pr",
    )
    quote_rows = quotes.select(
        *keys,
        "event_tm",
        "event_seq_nb",
        F.lit(1).alias("_kind"),
        "file_tm",
        "bid_pr",
        "bid_size",
        "ask_pr",
        "ask_size",
        F.lit(None).cast("decimal(10,2)").alias("trade_pr"),
        F.lit(None).cast("double").alias("mov_avg_pr"),
    )
    with_last = running_last(
        trade_rows.unionByName(quote_rows),
        keys,
        "event_tm",
        ["event_tm", "_kind", "event_seq_nb"],
        "event_seq_nb",
        F.col("_kind") == 0,
        ["trade_pr", "mov_avg_pr"],
        "_last",
        bucket_minutes,
    ).where(F.col("_kind") == 1)
    return with_last.select(
        *keys,
        "event_tm",
        "event_seq_nb",
        "file_tm",
        "bid_pr",
        "bid_size",
        "ask_pr",
        "ask_size",
        F.col("_last.trade_pr").alias("last_trade_pr"),
        F.col("_last.mov_avg_pr").alias("last_mov_avg_pr"),
    )


def trades_asof_quote(trades: DataFrame, quotes: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Backward as-of join the other way round: each trade with the latest quote at or
    before it in the same (trade_dt, symbol, exchange).

    "Latest" is the greatest (event_tm, event_seq_nb), a NULL sequence lowest; a quote at
    the trade's own instant counts. Keys and times must be known on both sides (NULLs never
    match), and trades with no such quote are left out. One row per trade, never one per
    (trade, quote) pair: the quote travels as a running last value over the merged,
    time-bucketed timeline, so a busy symbol-day is spread over many tasks.
    """
    keys = ["trade_dt", "symbol", "exchange"]
    known = F.col("event_tm").isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    quote_rows = quotes.where(known).select(
        *keys,
        "event_tm",
        "event_seq_nb",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("decimal(10,2)").alias("trade_pr"),
        F.col("event_tm").alias("quote_tm"),
        F.col("event_seq_nb").alias("quote_seq_nb"),
        "bid_pr",
        "ask_pr",
    )
    trade_rows = trades.where(known).select(
        *keys,
        "event_tm",
        "event_seq_nb",
        F.lit(1).alias("_kind"),
        "trade_pr",
        F.lit(None).cast("timestamp_ntz").alias("quote_tm"),
        F.lit(None).cast("bigint").alias("quote_seq_nb"),
        F.lit(None).cast("decimal(10,2)").alias("bid_pr"),
        F.lit(None).cast("decimal(10,2)").alias("ask_pr"),
    )
    with_quote = running_last(
        quote_rows.unionByName(trade_rows),
        keys,
        "event_tm",
        ["event_tm", "_kind", "event_seq_nb"],
        "event_seq_nb",
        F.col("_kind") == 0,
        ["quote_tm", "quote_seq_nb", "bid_pr", "ask_pr"],
        "_q",
        bucket_minutes,
    ).where((F.col("_kind") == 1) & F.col("_q").isNotNull())
    return with_quote.select(
        *keys,
        F.col("event_tm").alias("trade_tm"),
        F.col("event_seq_nb").alias("trade_seq_nb"),
        "trade_pr",
        F.col("_q.quote_tm").alias("quote_tm"),
        F.col("_q.quote_seq_nb").alias("quote_seq_nb"),
        F.col("_q.bid_pr").alias("bid_pr"),
        F.col("_q.ask_pr").alias("ask_pr"),
    )


def quotes_with_prior_close(quotes: DataFrame, closes: DataFrame, missing_close_as_zero: bool = True) -> DataFrame:
    """Quotes with ``bid_pr_mv`` and ``ask_pr_mv``, the movement from the prior business day's close.

    ``closes`` has one row per trade_dt, symbol and exchange. Each quote looks up the close of
    its own prior business day; the join strategy is left to adaptive execution.
    """
    keys = ["trade_dt", "symbol", "exchange"]
    keyed = quotes.withColumn("_prior_dt", previous_business_day(F.col("trade_dt")))
    joined = keyed.join(closes.withColumnRenamed("trade_dt", "_prior_dt"), ["_prior_dt", "symbol", "exchange"], "left")
    close = F.col("close_pr")
    return joined.select(
        *keys,
        *[c for c in quotes.columns if c not in keys],
        quote_price_movement(F.col("bid_pr"), close, missing_close_as_zero).cast("decimal(11,2)").alias("bid_pr_mv"),
        quote_price_movement(F.col("ask_pr"), close, missing_close_as_zero).cast("decimal(11,2)").alias("ask_pr_mv"),
    )


def quote_trade_timeline(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades and quotes tagged 'T' or 'Q' in one table, missing columns NULL (decimals kept)."""
    q = quotes.withColumn("rec_type", F.lit("Q"))
    t = trades.withColumn("rec_type", F.lit("T"))
    return q.unionByName(t, allowMissingColumns=True)


def quote_price_movement(price: Column, close: Column, missing_close_as_zero: bool = True) -> Column:
    """Price minus the prior close, the close taken as 0 when missing (unless disabled)."""
    c = F.coalesce(close, F.lit(0).cast("decimal(10,2)")) if missing_close_as_zero else close
    return price - c


# ---- sized trades: daily load and analytics ------------------------------------------


def sized_trades(events: DataFrame) -> DataFrame:
    """Trade events read as sized trades (no corrections applied)."""
    return events.where(F.col("rec_type") == "T").select(
        F.col("event_seq_nb").alias("trade_id"),
        F.col("trade_dt").alias("trade_date"),
        "symbol",
        "exchange",
        F.col("event_tm").alias("trade_time"),
        F.col("trade_pr").alias("price"),
        F.col("trade_size").alias("size"),
    )


def timed_quotes(events: DataFrame) -> DataFrame:
    """Quote events with quote ids and times, exact repeats removed."""
    return (
        events.where(F.col("rec_type") == "Q")
        .select(
            F.col("event_seq_nb").alias("quote_id"),
            F.col("trade_dt").alias("quote_date"),
            "symbol",
            F.col("event_tm").alias("quote_time"),
            "bid_pr",
            "ask_pr",
        )
        .dropDuplicates()
    )


def clean_trades(trades: DataFrame) -> DataFrame:
    """Remove exact repeated rows, then rows with a NULL in any '_id' column."""
    from keelson.operators.profiling import drop_duplicate_rows, drop_null_ids

    return drop_null_ids(drop_duplicate_rows(trades))


def trade_analytics(trades: DataFrame, width_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Per trade: price change, open and last price, running high and low, cumulative
    volume, whole-day VWAP, and 30-minute volatility and average, per (trade_date, symbol)
    across exchanges, trades ordered by trade_time then trade_id.

    Running values are prefix scans: evaluated within time buckets and combined with a
    per-bucket carry (max, min, sum and first are associative), so a busy symbol-day is
    split across tasks. The carry rows go through the shuffle of the 30-minute frames with
    the trades, and every measure is evaluated where that leaves them.
    """
    keys = ["trade_date", "symbol"]
    rows = trades.withColumn("_c", F.lit(1)).unionByName(_bucket_carry(trades, keys, bucket_minutes), allowMissingColumns=True)
    framed = trailing_window(
        rows,
        keys,
        "trade_time",
        width_minutes,
        {
            "volatility_30m": lambda v: F.stddev_samp(v.cast("double")),
            "moving_avg_price": lambda v: F.avg(v.cast("double")),
        },
        "price",
        bucket_minutes,
        ["_c", *_TRADE_ORDER[1:]],
    )
    return _prefix_measures(framed, [*keys, "_b"])


# Trade order within a (trade_date, symbol) day: time, id, then the remaining columns so
# that versions sharing a time and id still order the same way on every run.
_TRADE_ORDER = ["trade_time", "trade_id", "price", "exchange", "size"]


def _bucket_carry(trades: DataFrame, keys: list[str], bucket_minutes: int) -> DataFrame:
    """One row per (keys, time bucket) with trades, at the time of its first trade.

    It has the values of all earlier buckets of the same day (running max, min, volume, last
    price) and of the whole day (open price, VWAP). ``_c`` is 0, so that it sorts before the
    bucket's trades.
    """
    from keelson.operators.timeseries import MICROS_PER_MINUTE, micros

    bucket = F.floor(micros(F.col("trade_time")) / F.lit(bucket_minutes * MICROS_PER_MINUTE)).cast("bigint")
    row = F.struct(*[F.col(c) for c in _TRADE_ORDER])
    summary = trades.groupBy(*keys, bucket.alias("_b")).agg(
        F.min("trade_time").alias("trade_time"),
        F.max("price").alias("_bhi"),
        F.min("price").alias("_blo"),
        F.sum("size").alias("_bvol"),
        F.sum(F.col("price") * F.col("size")).alias("_bpv"),
        F.min(row)["price"].alias("_bfirst"),
        F.max(row)["price"].alias("_blast"),
    )
    per_key = Window.partitionBy(*keys).orderBy("_b")
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    whole = per_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    day_pv, day_volume = F.sum("_bpv").over(whole), F.sum("_bvol").over(whole)
    return summary.select(
        *keys,
        "trade_time",
        F.lit(0).alias("_c"),
        F.max("_bhi").over(earlier).alias("_hi_in"),
        F.min("_blo").over(earlier).alias("_lo_in"),
        # Trades with an unknown time are at or before no other trade.
        F.sum(F.when(F.col("_b").isNotNull(), F.col("_bvol"))).over(earlier).alias("_vol_in"),
        F.last("_blast").over(earlier).alias("_last_in"),
        F.first("_bfirst").over(whole).alias("_open"),
        F.when(day_volume != 0, day_pv.cast("double") / day_volume.cast("double")).alias("_vwap"),
    )


def _prefix_measures(rows: DataFrame, bucket_keys: list[str]) -> DataFrame:
    """Running and whole-day trade measures from trades and carry rows, per ``bucket_keys``."""
    price = F.col("price")
    in_bucket = Window.partitionBy(*bucket_keys)
    wb = in_bucket.orderBy("_t", "_c", *_TRADE_ORDER[1:])
    so_far = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_time_so_far = in_bucket.orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    measured = rows.select(
        "*",
        F.max(F.coalesce(price, "_hi_in")).over(so_far).alias("_hi"),
        F.min(F.coalesce(price, "_lo_in")).over(so_far).alias("_lo"),
        F.sum(F.coalesce("size", "_vol_in")).over(same_time_so_far).alias("_vol"),
        F.lag(F.coalesce(price, "_last_in")).over(wb).alias("_prev"),
        F.first("_open").over(so_far).alias("_day_open"),
        F.first("_vwap").over(so_far).alias("vwap"),
    ).where(F.col("_c") == 1)
    return measured.select(
        "trade_id",
        "trade_date",
        "symbol",
        "exchange",
        "trade_time",
        "price",
        "size",
        (F.col("price") - F.col("_prev")).cast("decimal(11,2)").alias("price_change"),
        F.col("_day_open").cast("decimal(10,2)").alias("open_price"),
        F.col("price").alias("last_price"),
        F.col("_hi").cast("decimal(10,2)").alias("daily_high"),
        F.col("_lo").cast("decimal(10,2)").alias("daily_low"),
        F.when(F.col("trade_time").isNotNull(), F.col("_vol")).cast("bigint").alias("cumulative_volume"),
        "vwap",
        "volatility_30m",
        "moving_avg_price",
    )


def trades_with_same_time_quote(analytics: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade with every quote of the same symbol at the same instant, or one row with
    NULL quote columns."""
    q = quotes.select(
        F.col("symbol").alias("_qs"), F.col("quote_time").alias("_qt"), "quote_id", "bid_pr", "ask_pr"
    )
    cond = (F.col("symbol") == F.col("_qs")) & (F.col("trade_time") == F.col("_qt"))
    return analytics.join(q, cond, "left").drop("_qs", "_qt")


def symbol_summary(analytics: DataFrame) -> DataFrame:
    """Per symbol over analysed trades (before any quote join): mean price, VWAP and
    volatility, and total volume."""
    return analytics.groupBy("symbol").agg(
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.avg("vwap").alias("avg_vwap"),
        F.avg("volatility_30m").alias("avg_volatility"),
        F.sum("size").cast("bigint").alias("total_volume"),
    )
