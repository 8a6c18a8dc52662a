"""The best bid and ask of the whole market, across all exchanges that quote a symbol."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.timeseries import running_last

DAY = ["trade_dt", "symbol"]
_BEST = ["best_bid", "best_bid_exchange", "best_ask", "best_ask_exchange"]


class BestQuote:
    """The best of the quotes that stand on each exchange; ties go to the smallest name."""

    def __init__(self):
        self._standing: dict[str, int] = {}
        self.best: tuple[int, str] | None = None

    def replace(self, exchange: str, price: int | None) -> None:
        """``exchange`` now stands at ``price``, lower being better; NULL withdraws its quote."""
        self._standing.pop(exchange, None)
        if price is not None:
            self._standing[exchange] = price
            if self.best is None or (price, exchange) <= self.best:
                self.best = price, exchange
                return
        if self.best and self.best[1] == exchange:
            self.best = min(((p, e) for e, p in self._standing.items()), default=None)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the best quotes after each row; a bucket starts with what stood before it."""
    bucket = bids = asks = None
    for batch in batches:
        found = []
        for *here, exchange, bid, ask in zip(*(batch[c].to_pylist() for c in [*DAY, "bucket", "exchange", "bid", "ask"])):
            if here != bucket:
                bucket, bids, asks = here, BestQuote(), BestQuote()
            bids.replace(exchange, None if bid is None else -bid)
            asks.replace(exchange, ask)
            bid, ask = bids.best or (None, None), asks.best or (None, None)
            found.append((None if bid[0] is None else -bid[0], bid[1], *ask))
        columns = zip(*found) if found else [[]] * 4
        for name, values, kind in zip(_BEST, columns, [pa.int64(), pa.string()] * 2):
            batch = batch.append_column(name, pa.array(values, kind))
        yield batch


def consolidated_quotes(quotes: DataFrame) -> DataFrame:
    """Every corrected quote with the best standing bid and ask after it, and their ``spread``.

    Within a trade date and symbol, quotes count in order of event time, sequence number (NULL
    first) and exchange. An exchange's latest quote stands until its next one and replaces it
    entirely; a NULL price means that it gives none. Quotes without trade date, symbol, exchange
    or event time are left out. No quotes, no rows.

    A busy symbol's day is cut by the hour. Each hour starts with the last quote of every exchange
    before it, taken from a summary with a row per exchange and hour, so all hours are replayed
    side by side and a task holds one price per exchange.
    """

    def cents(price: str) -> Column:
        return (F.col(price) * 100).cast("long")

    known = quotes.dropna(subset=[*DAY, "exchange", "event_tm"]).select(
        *DAY, "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr", cents("bid_pr").alias("bid"), cents("ask_pr").alias("ask"),
        (F.unix_date(F.to_date("event_tm")) * 24 + F.hour("event_tm")).alias("bucket"),
    )
    last = F.max(F.struct("event_tm", "event_seq_nb", "bid", "ask")).alias("last")
    hours = known.groupBy(*DAY, "exchange", "bucket").agg(last)
    day = Window.partitionBy(*DAY)
    hours = hours.withColumns(
        {
            "buckets": F.sort_array(F.collect_set("bucket").over(day)),
            "next": F.lead("bucket").over(Window.partitionBy(*DAY, "exchange").orderBy("bucket")),
        }
    )
    later = F.filter("buckets", lambda b: (b > F.col("bucket")) & (F.col("next").isNull() | (b <= F.col("next"))))
    carried = hours.select(*DAY, "exchange", "last.bid", "last.ask", F.explode(later).alias("bucket"))
    rows = known.withColumn("quoted", F.lit(True)).unionByName(carried.withColumn("quoted", F.lit(False)), allowMissingColumns=True)
    rows = rows.repartition(*DAY, "bucket").sortWithinPartitions(*DAY, "bucket", "quoted", "event_tm", F.asc_nulls_first("event_seq_nb"), "exchange")
    replayed = rows.mapInArrow(_replay, f"{_fields(rows)}, best_bid long, best_bid_exchange string, best_ask long, best_ask_exchange string")

    def price(amount: Column, digits: int) -> Column:
        return (amount.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(f"decimal({digits},2)")

    return replayed.where("quoted").select(
        *DAY, "exchange", "event_tm", "event_seq_nb", "bid_pr", "ask_pr",
        price(F.col("best_bid"), 10).alias("best_bid_pr"), "best_bid_exchange",
        price(F.col("best_ask"), 10).alias("best_ask_pr"), "best_ask_exchange",
        price(F.col("best_ask") - F.col("best_bid"), 11).alias("spread"),
    )


def execution_quality(trades: DataFrame, market: DataFrame) -> DataFrame:
    """How each exchange's trades compare with the best bid and ask of the whole market.

    ``market`` holds consolidated quotes. A trade meets the last of them at or before its time,
    whatever the exchange. Per trade date, symbol and exchange: number of trades, those that meet a
    bid and an ask, those of them priced outside the two, and the mean effective spread (twice the
    distance from the middle). Trades without date, symbol, exchange, time or price are left out.
    """
    best = ["best_bid_pr", "best_ask_pr"]
    # One row per instant: the last quote in order of sequence number (NULL first) and exchange.
    last = F.max(F.struct("event_seq_nb", "exchange", *best)).alias("last")
    moments = market.groupBy(*DAY, "event_tm").agg(last).select(*DAY, "event_tm", *(f"last.{c}" for c in best))
    traded = trades.dropna(subset=[*DAY, "exchange", "event_tm", "trade_pr"]).select(*DAY, "event_tm", "exchange", "trade_pr")
    timeline = moments.withColumn("is_trade", F.lit(0)).unionByName(traded.withColumn("is_trade", F.lit(1)), allowMissingColumns=True)
    timeline = timeline.withColumn("no_seq", F.lit(None).cast("long"))
    order = ["event_tm", "is_trade", "no_seq"]
    met = running_last(timeline, DAY, "event_tm", order, "no_seq", F.col("is_trade") == 0, best, "market").where("is_trade = 1")
    bid, ask, price = F.col("market.best_bid_pr"), F.col("market.best_ask_pr"), F.col("trade_pr")
    spread = F.abs(price * 2 - bid - ask)
    return met.groupBy(*DAY, "exchange").agg(
        F.count("*").alias("trades"),
        F.count(spread).alias("compared_trades"),
        F.count_if(spread.isNotNull() & ((price < bid) | (price > ask))).alias("outside_trades"),
        F.try_divide(F.sum(spread).cast("double"), F.count(spread)).alias("avg_effective_spread"),
    )


def _fields(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
