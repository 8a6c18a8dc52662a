"""Market data jobs: feed ingest, end-of-day corrections, quote and trade analytics.

Jobs take ``(spark, data_dir)`` where ``data_dir`` holds ``landed_lines`` and
``market_events``. Jobs whose result is a stored table write it under a fresh folder of
the cluster's checkpoint location and return what they read back, which also cuts the
lineage of the returned DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import bind_schema
from keelson.functions.dates import previous_business_day, previous_trading_day
from keelson.operators import market as M
from keelson.operators.consolidated import consolidated_quotes, execution_quality
from keelson.session import fresh_path, read_table, stored
from keelson.sources.feeds import EVENT_SCHEMA, parse_feed_lines, reject_report
from keelson.sources.files import (
    partition_audit,
    scan_csv_inferred,
    scan_partition,
    scan_table,
    scan_table_dates,
    sink_by_record_type,
    sink_replace_partitions,
    sink_table_overwrite,
)
from keelson.sources.landed import landed_lines

EOD_COLUMNS = [
    "rec_type",
    "trade_dt",
    "symbol",
    "exchange",
    "event_tm",
    "event_seq_nb",
    "file_tm",
    "trade_pr",
    "bid_pr",
    "bid_size",
    "ask_pr",
    "ask_size",
]


def market_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_events")


# ---- ingest --------------------------------------------------------------------------


def market_ingest(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines, write them partitioned by record type (replacing earlier output)
    and return (events read back, rows per record type)."""
    events = parse_feed_lines(lines)
    sink_by_record_type(events, output_dir)
    spark = lines.sparkSession
    stored = spark.read.schema(EVENT_SCHEMA).parquet(output_dir).select(*EVENT_SCHEMA.names)
    return stored, partition_audit(spark, output_dir)


def market_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = landed_lines(spark, data_dir, "exchange/")
    folder = fresh_path(spark, "market_ingest")
    events, counts = market_ingest(lines, f"{folder}/events")
    counts.write.parquet(f"{folder}/counts")
    return events


def ingest_partition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored record type T, Q and B after ingest, 0 for an absent type."""
    lines = landed_lines(spark, data_dir, "exchange/")
    _, counts = market_ingest(lines, fresh_path(spark, "market_ingest"))
    return counts


# ---- end of day ----------------------------------------------------------------------


def end_of_day_load(events: DataFrame, output_dir: str, dates: Iterable | None = None) -> DataFrame:
    """Store corrected trades and quotes under ``output_dir`` partitioned by trade_dt,
    replacing only the loaded dates, and return both read back.

    One correction aggregate feeds one write partitioned by (rec_type, trade_dt): the
    trade table is ``output_dir/rec_type=T`` and the quote table ``output_dir/rec_type=Q``,
    each partitioned by trade_dt. Writing both in a single pass means the events are
    scanned and shuffled once.
    """
    corrected = M.corrected_events(events, dates)
    dates = None if dates is None else list(dates)
    loaded = [{"rec_type": r, "trade_dt": d} for r in ("T", "Q") for d in dates or []]
    sink_replace_partitions(corrected, output_dir, ["rec_type", "trade_dt"], loaded)
    return read_corrected(events.sparkSession, output_dir, dates)


def read_corrected(spark: SparkSession, output_dir: str, dates: Iterable | None = None) -> DataFrame:
    """Corrected trades and quotes of the stored tables, in one event layout; a filter on
    rec_type or trade_dt prunes to the matching folders."""
    stored = scan_table(spark, output_dir, EOD_SCHEMA)
    return stored if dates is None else M._dates_filter(stored, dates)


EOD_SCHEMA = T.StructType(
    [T.StructField(c, EVENT_SCHEMA[c].dataType if c in EVENT_SCHEMA.names else T.TimestampNTZType()) for c in EOD_COLUMNS]
)


def end_of_day_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return end_of_day_load(market_events(spark, data_dir), fresh_path(spark, "end_of_day"))


def latest_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per trade record: the newest arrival, ties to the higher price."""
    return M.latest_correction(M.project_trades(market_events(spark, data_dir)))


def quote_trade_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected quotes and trades in one table tagged 'Q' or 'T', missing columns NULL."""
    corrected = M.corrected_events(market_events(spark, data_dir))
    return M.quote_trade_timeline(M.corrected_quotes(corrected), M.corrected_trades(corrected))


def latest_correction_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = M.project_trades(market_events(spark, data_dir))
    return M.latest_correction_ties(trades)


# ---- business days and closes --------------------------------------------------------


def trade_dates(events: DataFrame) -> DataFrame:
    return events.where(F.col("trade_dt").isNotNull()).select("trade_dt").distinct()


def previous_business_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    days = trade_dates(market_events(spark, data_dir))
    return days.select("trade_dt", previous_business_day(F.col("trade_dt")).alias("prev_business_dt"))


# Holidays used by the trading-day job; callers of previous_trading_day pass their own.
TRADING_HOLIDAYS = ["2026-02-27", "2026-03-16"]


def previous_trading_day_job(spark: SparkSession, data_dir: str, holidays: Iterable = TRADING_HOLIDAYS) -> DataFrame:
    days = trade_dates(market_events(spark, data_dir))
    return days.select("trade_dt", previous_trading_day(F.col("trade_dt"), holidays).alias("prev_trading_dt"))


def prior_day_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "prior_close")
    corrected = end_of_day_load(market_events(spark, data_dir), f"{root}/corrected")
    return M.prior_day_close(corrected)


def trade_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = M.corrected_trades(M.corrected_events(market_events(spark, data_dir)))
    return M.trade_moving_average(trades).select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr"
    )


def trades_with_latest_quote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected trade with the latest corrected quote at or before it (same date,
    symbol and exchange): the quote in force when the trade printed.

    Corrections are stored once and the as-of join reads the stored trade and quote tables,
    so its two reads of each side (timeline and per-bucket carry) are scans, not repeated
    correction aggregates.
    """
    stored = fresh_path(spark, "latest_quote")
    corrected = end_of_day_load(market_events(spark, data_dir), f"{stored}/corrected")
    return M.trades_asof_quote(M.corrected_trades(corrected), M.corrected_quotes(corrected))


def consolidated_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market-wide best bid and ask at every corrected quote."""
    corrected = end_of_day_load(market_events(spark, data_dir), fresh_path(spark, "consolidated"))
    return consolidated_quotes(corrected.where("rec_type = 'Q'"))


def execution_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade prices of each exchange against the market-wide best bid and ask at that moment."""
    corrected = end_of_day_load(market_events(spark, data_dir), fresh_path(spark, "execution"))
    market = stored(consolidated_quotes(corrected.where("rec_type = 'Q'")), "best-quotes")
    return execution_quality(M.corrected_trades(corrected), market)


def market_day_report(spark: SparkSession, corrected_dir: str, trade_date: dt.date | None = None) -> DataFrame:
    """Range, close, change and spread per symbol and exchange on one day, by default the last.

    Reads the tables stored by :func:`end_of_day_load`: trades of the day and its previous
    business day, quotes of the day.
    """
    if trade_date is None:
        trade_date = read_corrected(spark, corrected_dir).agg(F.max("trade_dt")).first()[0]
    days = [] if trade_date is None else [trade_date, _prev_weekday(trade_date)]
    trades = scan_table_dates(spark, corrected_dir, days, schema=EOD_SCHEMA).where(F.col("rec_type") == "T")
    quotes = scan_table_dates(spark, corrected_dir, days[:1], schema=EOD_SCHEMA).where(F.col("rec_type") == "Q")
    return M.day_report(trades.unionByName(quotes), trade_date)


def market_day_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report of the last day in ``market_events``, after its corrections are stored."""
    folder = fresh_path(spark, "day_report")
    end_of_day_load(market_events(spark, data_dir), folder)
    return market_day_report(spark, folder)


def trade_minute_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute bars from the trade partition of the events, stored by record type."""
    folder = fresh_path(spark, "events_by_type")
    events = market_events(spark, data_dir)
    sink_by_record_type(events, folder)
    return M.trade_minute_bars(scan_partition(spark, folder, "partition", "T", events.schema))


def feed_reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why lines of the exchange feeds were rejected, per file."""
    return reject_report(landed_lines(spark, data_dir, "exchange/"))


# ---- quote analytics (flagship) ------------------------------------------------------


def quote_analytics(
    spark: SparkSession, corrected_dir: str, output_dir: str, dates: Iterable | None = None
) -> DataFrame:
    """Corrected quotes with last trade, moving average and movement from the prior close.

    Reads the corrected trade and quote tables stored by :func:`end_of_day_load` under
    ``corrected_dir`` (the requested dates and their prior business days, for the closes),
    writes the result partitioned by trade_dt replacing only the analysed dates, and
    returns it read back. Reading stored tables means the corrections are computed once,
    not once per use inside the plan.
    """
    wanted = None
    load_dates = None
    if dates is not None:
        wanted = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
        load_dates = sorted(set(wanted) | {_prev_weekday(d) for d in wanted})
    corrected = read_corrected(spark, corrected_dir, load_dates)
    result = M.quote_analytics(corrected)
    if wanted is not None:
        result = M._dates_filter(result, wanted)
    sink_replace_partitions(result, output_dir, ["trade_dt"], [{"trade_dt": d} for d in wanted or []])
    stored = scan_table(spark, output_dir, result.schema)
    return stored if wanted is None else M._dates_filter(stored, wanted)


def _prev_weekday(d):
    back = {0: 3, 6: 2}.get(d.weekday(), 1)
    return d - dt.timedelta(days=back)


def quote_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day corrections stored, then quote analytics over the stored tables."""
    root = fresh_path(spark, "quote_analytics")
    end_of_day_load(market_events(spark, data_dir), f"{root}/corrected")
    return quote_analytics(spark, f"{root}/corrected", f"{root}/enriched_quotes")


# ---- sized trades ----------------------------------------------------------------------


def _store_cleaned(rows: DataFrame, store: Callable[[DataFrame], None]) -> tuple[dict, dict]:
    """Store the distinct rows with every '_id' column known; reports before and after.

    One grouping by all columns serves all three steps: the grouped rows are the distinct
    rows with their copy counts, and both reports are observed on that data while the
    cleaned rows are written.
    """
    from pyspark.sql import Observation

    from keelson.functions.columns import id_columns
    from keelson.operators.profiling import row_copies

    cols = rows.columns

    def col(c):
        return F.col(f"`{c}`")

    seen_before, seen_after = Observation("daily_load_before"), Observation("daily_load_after")
    copies = row_copies(rows, "_n").observe(
        seen_before,
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        *[
            F.coalesce(F.sum(F.when(col(c).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(f"n{i}")
            for i, c in enumerate(cols)
        ],
    )
    known_ids = F.lit(True)
    for c in id_columns(rows):
        known_ids = known_ids & col(c).isNotNull()
    cleaned = (
        copies.where(known_ids)
        .drop("_n")
        .observe(
            seen_after,
            F.count(F.lit(1)).cast("bigint").alias("total_rows"),
            *[F.count_if(col(c).isNull()).cast("bigint").alias(f"n{i}") for i, c in enumerate(cols)],
        )
    )
    store(cleaned)
    b, a = seen_before.get, seen_after.get
    before = {
        "total_rows": b["total_rows"],
        "null_counts": {c: b[f"n{i}"] for i, c in enumerate(cols)},
        "duplicate_rows": b["total_rows"] - b["distinct_rows"],
    }
    after = {
        "total_rows": a["total_rows"],
        "null_counts": {c: a[f"n{i}"] for i, c in enumerate(cols)},
        "duplicate_rows": 0,
    }
    return before, after


def daily_load(events: DataFrame, output_dir: str, dates: Iterable | None = None) -> tuple[DataFrame, dict, dict]:
    """Clean a day's sized trades, report quality before and after, store by trade date.

    Returns (cleaned trades read back, report before cleaning, report after cleaning); a
    report is {"total_rows", "null_counts" per column, "duplicate_rows"}, the after-report
    covering the rows of this load.
    """
    trades = M.sized_trades(events)
    if dates is not None:
        dates = list(dates)
        trades = M._dates_filter(trades, dates, "trade_date")

    def store(cleaned: DataFrame) -> None:
        sink_replace_partitions(cleaned, output_dir, ["trade_date"], [{"trade_date": d} for d in dates or []])

    before, after = _store_cleaned(trades, store)
    stored = scan_table(events.sparkSession, output_dir, trades.schema)
    if dates is not None:
        stored = M._dates_filter(stored, dates, "trade_date")
    return stored, before, after


def daily_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stored, _, _ = daily_load(market_events(spark, data_dir), fresh_path(spark, "daily_load"))
    return stored


QUOTE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("quote_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("quote_time", T.TimestampNTZType()),
        T.StructField("bid_pr", T.DecimalType(10, 2)),
        T.StructField("bid_size", T.IntegerType()),
        T.StructField("ask_pr", T.DecimalType(10, 2)),
        T.StructField("ask_size", T.IntegerType()),
    ]
)


def quote_load(spark: SparkSession, csv_path: str, output_dir: str) -> tuple[DataFrame, dict, dict]:
    """Clean the quote files of ``csv_path`` and replace the whole quotes table with them.

    Returns the table read back and the reports before and after cleaning, as the daily load.
    """
    quotes = bind_schema(scan_csv_inferred(spark, csv_path), QUOTE_FILE_SCHEMA)
    before, after = _store_cleaned(quotes, lambda cleaned: sink_table_overwrite(cleaned, output_dir, ["quote_date"]))
    return spark.read.schema(QUOTE_FILE_SCHEMA).parquet(output_dir).select(*quotes.columns), before, after


def cleaned_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sized trades cleaned as by the daily load, without storing them."""
    return M.clean_trades(M.sized_trades(market_events(spark, data_dir)))


def trade_analytics(trades: DataFrame, quotes: DataFrame, output_dir: str, dates: Iterable | None = None) -> DataFrame:
    """Trade measures joined to same-instant quotes, stored by trade_date and read back.

    With ``dates``, only these are analysed, replaced and returned.
    """
    if dates is not None:
        dates = list(dates)
        trades = M._dates_filter(trades, dates, "trade_date")
    joined = M.trades_with_same_time_quote(M.trade_analytics(trades), quotes)
    sink_replace_partitions(joined, output_dir, ["trade_date"], [{"trade_date": d} for d in dates or []])
    return M._dates_filter(scan_table(trades.sparkSession, output_dir, joined.schema), dates, "trade_date")


def trade_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = market_events(spark, data_dir)
    trades = M.clean_trades(M.sized_trades(events))
    return trade_analytics(trades, M.timed_quotes(events), fresh_path(spark, "trade_analytics"))


def symbol_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.symbol_summary(M.trade_analytics(cleaned_trades(spark, data_dir)))


# ---- the same results in DuckDB SQL ------------------------------------------------------

PREVIOUS_BUSINESS_DAY_SQL = """
SELECT DISTINCT trade_dt,
       CAST(trade_dt - CASE dayofweek(trade_dt) WHEN 1 THEN 3 WHEN 0 THEN 2 ELSE 1 END * INTERVAL 1 DAY AS DATE)
         AS prev_business_dt
FROM market_events WHERE trade_dt IS NOT NULL
"""

CORRECTED_EVENTS_SQL = """
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, file_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size
FROM (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm AS file_tm,
         CASE WHEN rec_type = 'T' THEN trade_pr END AS trade_pr,
         CASE WHEN rec_type = 'Q' THEN bid_pr END AS bid_pr,
         CASE WHEN rec_type = 'Q' THEN bid_size END AS bid_size,
         CASE WHEN rec_type = 'Q' THEN ask_pr END AS ask_pr,
         CASE WHEN rec_type = 'Q' THEN ask_size END AS ask_size,
         row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
           ORDER BY arrival_tm DESC NULLS LAST,
                    CASE WHEN rec_type = 'T' THEN trade_pr END DESC NULLS LAST,
                    CASE WHEN rec_type = 'Q' THEN bid_pr END DESC NULLS LAST,
                    CASE WHEN rec_type = 'Q' THEN bid_size END DESC NULLS LAST,
                    CASE WHEN rec_type = 'Q' THEN ask_pr END DESC NULLS LAST,
                    CASE WHEN rec_type = 'Q' THEN ask_size END DESC NULLS LAST) AS rn
  FROM market_events WHERE rec_type IN ('T', 'Q')
) WHERE rn = 1
"""

MARKET_DAY_REPORT_SQL = f"""
WITH e AS (SELECT * FROM ({CORRECTED_EVENTS_SQL}) WHERE symbol IS NOT NULL AND exchange IS NOT NULL),
d AS (SELECT max(trade_dt) AS day, max(trade_dt) - CASE isodow(max(trade_dt)) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS prior
      FROM ({CORRECTED_EVENTS_SQL})),
closes AS (
  SELECT trade_dt, symbol, exchange, last(trade_pr ORDER BY event_tm NULLS FIRST, event_seq_nb NULLS FIRST) AS close_pr
  FROM e WHERE rec_type = 'T' AND trade_pr IS NOT NULL GROUP BY ALL
)
SELECT e.trade_dt, e.symbol, e.exchange, count(*) FILTER (rec_type = 'T'), count(*) FILTER (rec_type = 'Q'),
       max(trade_pr), min(trade_pr), any_value(c.close_pr), any_value(p.close_pr),
       any_value(CASE WHEN p.close_pr <> 0 THEN 100 * (c.close_pr - p.close_pr)::DOUBLE / p.close_pr END),
       avg((ask_pr - bid_pr)::DOUBLE)
FROM e JOIN d ON e.trade_dt = d.day
LEFT JOIN closes c ON c.trade_dt = d.day AND c.symbol = e.symbol AND c.exchange = e.exchange
LEFT JOIN closes p ON p.trade_dt = d.prior AND p.symbol = e.symbol AND p.exchange = e.exchange
GROUP BY ALL
"""

TRADE_MINUTE_BARS_SQL = """
SELECT trade_dt, symbol, date_trunc('minute', event_tm) AS bar_time,
       first(trade_pr ORDER BY event_tm, event_seq_nb NULLS FIRST, exchange NULLS FIRST), max(trade_pr), min(trade_pr),
       last(trade_pr ORDER BY event_tm, event_seq_nb NULLS FIRST, exchange NULLS FIRST), coalesce(sum(trade_size), 0)::BIGINT
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
           ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST, trade_size DESC NULLS LAST) AS rn
  FROM market_events WHERE rec_type = 'T'
) WHERE rn = 1 AND trade_pr IS NOT NULL AND event_tm IS NOT NULL
GROUP BY ALL
"""

LATEST_CORRECTION_TIES_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm AS file_tm, trade_pr
FROM (
  SELECT *, max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb) AS newest
  FROM market_events WHERE rec_type = 'T' AND arrival_tm IS NOT NULL
) WHERE arrival_tm = newest
"""

TRADE_MOVING_AVERAGE_SQL = f"""
WITH c AS ({CORRECTED_EVENTS_SQL}),
t AS (SELECT * FROM c WHERE rec_type = 'T' AND trade_pr IS NOT NULL)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       avg(trade_pr::DOUBLE) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
         RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW) AS mov_avg_pr
FROM t
"""

PRIOR_DAY_CLOSE_SQL = f"""
WITH c AS ({CORRECTED_EVENTS_SQL}),
closes AS (
  SELECT trade_dt, symbol, exchange,
         list(trade_pr ORDER BY event_tm NULLS FIRST, event_seq_nb NULLS FIRST)[-1] AS close_pr
  FROM c WHERE rec_type = 'T' AND trade_pr IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  GROUP BY ALL
),
days AS (
  SELECT DISTINCT trade_dt, symbol, exchange,
         CAST(trade_dt - CASE dayofweek(trade_dt) WHEN 1 THEN 3 WHEN 0 THEN 2 ELSE 1 END * INTERVAL 1 DAY AS DATE)
           AS prior_dt
  FROM c WHERE symbol IS NOT NULL AND exchange IS NOT NULL AND trade_dt IS NOT NULL
)
SELECT d.trade_dt, d.symbol, d.exchange, d.prior_dt, closes.close_pr
FROM days d JOIN closes ON closes.trade_dt = d.prior_dt AND closes.symbol = d.symbol AND closes.exchange = d.exchange
"""

# The as-of join stated as a running last value over the merged timeline in DuckDB.
QUOTE_ANALYTICS_SQL = f"""
WITH c AS ({CORRECTED_EVENTS_SQL}),
t AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
         avg(trade_pr::DOUBLE) OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
           RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW) AS mov_avg_pr
  FROM c WHERE rec_type = 'T' AND trade_pr IS NOT NULL
),
u AS (
  SELECT trade_dt, symbol, exchange, event_tm, 0 AS kind, event_seq_nb, NULL::TIMESTAMP AS file_tm,
         NULL::DECIMAL(10,2) AS bid_pr, NULL::INTEGER AS bid_size, NULL::DECIMAL(10,2) AS ask_pr,
         NULL::INTEGER AS ask_size, struct_pack(pr := trade_pr, ma := mov_avg_pr) AS tv
  FROM t
  UNION ALL
  SELECT trade_dt, symbol, exchange, event_tm, 1, event_seq_nb, file_tm, bid_pr, bid_size, ask_pr, ask_size, NULL
  FROM c WHERE rec_type = 'Q'
),
j AS (
  SELECT *, last_value(tv IGNORE NULLS) OVER (PARTITION BY trade_dt, symbol, exchange
           ORDER BY event_tm NULLS FIRST, kind, event_seq_nb NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lt
  FROM u
),
pc AS ({PRIOR_DAY_CLOSE_SQL})
SELECT j.trade_dt, j.symbol, j.exchange, j.event_tm, j.event_seq_nb, j.file_tm, j.bid_pr, j.bid_size, j.ask_pr,
       j.ask_size, j.lt.pr AS last_trade_pr, j.lt.ma AS last_mov_avg_pr,
       CAST(j.bid_pr - coalesce(pc.close_pr, 0) AS DECIMAL(11,2)) AS bid_pr_mv,
       CAST(j.ask_pr - coalesce(pc.close_pr, 0) AS DECIMAL(11,2)) AS ask_pr_mv
FROM j LEFT JOIN pc ON pc.trade_dt = j.trade_dt AND pc.symbol = j.symbol AND pc.exchange = j.exchange
WHERE j.kind = 1
"""

# The bounded trade-to-quote as-of join stated as a brute-force pairing that keeps, per
# trade, only the latest earlier quote.
TRADES_WITH_LATEST_QUOTE_SQL = f"""
WITH c AS ({CORRECTED_EVENTS_SQL}),
k AS (SELECT * FROM c WHERE trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_tm IS NOT NULL),
t AS (SELECT * FROM k WHERE rec_type = 'T'),
q AS (SELECT * FROM k WHERE rec_type = 'Q')
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm AS trade_tm, t.event_seq_nb AS trade_seq_nb, t.trade_pr,
       q.event_tm AS quote_tm, q.event_seq_nb AS quote_seq_nb, q.bid_pr, q.ask_pr
FROM t JOIN q ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange AND q.event_tm <= t.event_tm
QUALIFY row_number() OVER (PARTITION BY t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb
                           ORDER BY q.event_tm DESC, q.event_seq_nb DESC NULLS LAST) = 1
"""

DAILY_LOAD_SQL = """
SELECT DISTINCT event_seq_nb AS trade_id, trade_dt AS trade_date, symbol, exchange, event_tm AS trade_time,
       trade_pr AS price, trade_size AS size
FROM market_events WHERE rec_type = 'T' AND event_seq_nb IS NOT NULL
"""

_TRADE_MEASURES_SQL = f"""
SELECT *,
  price - lag(price) OVER w AS price_change,
  first_value(price) OVER w AS open_price,
  price AS last_price,
  max(price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_high,
  min(price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_low,
  CASE WHEN trade_time IS NOT NULL THEN sum(size) OVER (PARTITION BY trade_date, symbol ORDER BY trade_time NULLS LAST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT END AS cumulative_volume,
  sum(price * size) OVER (PARTITION BY trade_date, symbol)::DOUBLE
    / nullif(sum(size) OVER (PARTITION BY trade_date, symbol), 0)::DOUBLE AS vwap,
  stddev_samp(price::DOUBLE) OVER (PARTITION BY trade_date, symbol ORDER BY trade_time
    RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW) AS volatility_30m,
  avg(price::DOUBLE) OVER (PARTITION BY trade_date, symbol ORDER BY trade_time
    RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW) AS moving_avg_price
FROM ({DAILY_LOAD_SQL})
WINDOW w AS (PARTITION BY trade_date, symbol ORDER BY trade_time NULLS FIRST, trade_id NULLS FIRST,
             price NULLS FIRST, exchange NULLS FIRST, size NULLS FIRST)
"""

TRADE_ANALYTICS_SQL = f"""
WITH m AS ({_TRADE_MEASURES_SQL}),
q AS (SELECT DISTINCT event_seq_nb AS quote_id, trade_dt AS quote_date, symbol, event_tm AS quote_time, bid_pr, ask_pr
      FROM market_events WHERE rec_type = 'Q')
SELECT m.trade_id, m.trade_date, m.symbol, m.exchange, m.trade_time, m.price, m.size, m.price_change, m.open_price,
       m.last_price, m.daily_high, m.daily_low, m.cumulative_volume, m.vwap, m.volatility_30m, m.moving_avg_price,
       q.quote_id, q.bid_pr, q.ask_pr
FROM m LEFT JOIN q ON q.symbol = m.symbol AND q.quote_time = m.trade_time
"""

SYMBOL_SUMMARY_SQL = f"""
SELECT symbol, avg(price::DOUBLE) AS avg_price, avg(vwap) AS avg_vwap, avg(volatility_30m) AS avg_volatility,
       sum(size)::BIGINT AS total_volume
FROM ({_TRADE_MEASURES_SQL}) GROUP BY symbol
"""

LATEST_CORRECTION_SQL = """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, file_tm, trade_pr FROM (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm AS file_tm, trade_pr,
         row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                            ORDER BY arrival_tm DESC NULLS LAST, trade_pr DESC NULLS LAST) AS rn
  FROM market_events WHERE rec_type = 'T'
) WHERE rn = 1
"""

QUOTE_TRADE_TIMELINE_SQL = f"""
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, file_tm, bid_pr, bid_size, ask_pr, ask_size,
       rec_type, trade_pr
FROM ({CORRECTED_EVENTS_SQL})
"""

_INT_TEXT = "'^[+-]?[0-9]+$'"
_DEC_TEXT = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
_DATE_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_TS_TEXT = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?$'"

# Feed parsing stated in DuckDB: CSV fields by position, JSON values as text, then strict
# typing; anything incomplete or unreadable is quarantined as B with its raw line.
MARKET_INGEST_SQL = f"""
WITH l AS (
  SELECT file_path, line FROM landed_lines WHERE starts_with(file_path, 'exchange/')
),
c AS (
  SELECT line, string_split(line, ',') AS f, len(string_split(line, ',')) AS n FROM l WHERE ends_with(file_path, '.csv')
),
ct AS (
  SELECT line, f[3] AS rec, f[1] AS trade_dt, f[2] AS symbol, f[4] AS exchange, f[5] AS event_tm, f[6] AS seq,
         f[7] AS arrival, CASE WHEN f[3] = 'T' THEN f[8] END AS trade_pr,
         CASE WHEN f[3] = 'Q' THEN f[8] END AS bid_pr, CASE WHEN f[3] = 'Q' THEN f[9] END AS bid_size,
         CASE WHEN f[3] = 'Q' THEN f[10] END AS ask_pr, CASE WHEN f[3] = 'Q' THEN f[11] END AS ask_size,
         coalesce((f[3] = 'T' AND n >= 8) OR (f[3] = 'Q' AND n >= 11), false) AS complete
  FROM c
),
j AS (
  SELECT line, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN json_keys(line) END AS k
  FROM l WHERE ends_with(file_path, '.json')
),
jt AS (
  SELECT line, json_extract_string(line, '$.event_type') AS rec,
         json_extract_string(line, '$.trade_dt') AS trade_dt, json_extract_string(line, '$.symbol') AS symbol,
         json_extract_string(line, '$.exchange') AS exchange, json_extract_string(line, '$.event_tm') AS event_tm,
         json_extract_string(line, '$.event_seq_nb') AS seq, json_extract_string(line, '$.file_tm') AS arrival,
         CASE WHEN json_extract_string(line, '$.event_type') = 'T' THEN json_extract_string(line, '$.price') END AS trade_pr,
         CASE WHEN json_extract_string(line, '$.event_type') = 'Q' THEN json_extract_string(line, '$.bid_pr') END AS bid_pr,
         CASE WHEN json_extract_string(line, '$.event_type') = 'Q' THEN json_extract_string(line, '$.bid_size') END AS bid_size,
         CASE WHEN json_extract_string(line, '$.event_type') = 'Q' THEN json_extract_string(line, '$.ask_pr') END AS ask_pr,
         CASE WHEN json_extract_string(line, '$.event_type') = 'Q' THEN json_extract_string(line, '$.ask_size') END AS ask_size,
         coalesce(k IS NOT NULL AND (
           (json_extract_string(line, '$.event_type') = 'T' AND list_has_all(k, ['trade_dt', 'symbol', 'exchange', 'event_tm',
             'event_seq_nb', 'file_tm', 'price'])) OR
           (json_extract_string(line, '$.event_type') = 'Q' AND list_has_all(k, ['trade_dt', 'symbol', 'exchange', 'event_tm',
             'event_seq_nb', 'file_tm', 'bid_pr', 'bid_size', 'ask_pr', 'ask_size']))), false) AS complete
  FROM j
),
other AS (
  SELECT line, NULL AS rec, NULL AS trade_dt, NULL AS symbol, NULL AS exchange, NULL AS event_tm, NULL AS seq,
         NULL AS arrival, NULL AS trade_pr, NULL AS bid_pr, NULL AS bid_size, NULL AS ask_pr, NULL AS ask_size,
         false AS complete
  FROM l WHERE NOT ends_with(file_path, '.csv') AND NOT ends_with(file_path, '.json')
),
u AS (SELECT * FROM ct UNION ALL SELECT * FROM jt UNION ALL SELECT * FROM other),
t AS (
  SELECT *,
    CASE WHEN regexp_matches(trade_dt, {_DATE_TEXT}) THEN try_cast(trade_dt AS DATE) END AS d_dt,
    CASE WHEN regexp_matches(event_tm, {_TS_TEXT}) THEN try_cast(event_tm AS TIMESTAMP) END AS d_tm,
    CASE WHEN regexp_matches(seq, {_INT_TEXT}) THEN try_cast(seq AS BIGINT) END AS d_seq,
    CASE WHEN regexp_matches(arrival, {_TS_TEXT}) THEN try_cast(arrival AS TIMESTAMP) END AS d_arr,
    CASE WHEN regexp_matches(trade_pr, {_DEC_TEXT}) THEN try_cast(trade_pr AS DECIMAL(10,2)) END AS d_pr,
    CASE WHEN regexp_matches(bid_pr, {_DEC_TEXT}) THEN try_cast(bid_pr AS DECIMAL(10,2)) END AS d_bid,
    CASE WHEN regexp_matches(bid_size, {_INT_TEXT}) THEN try_cast(bid_size AS INTEGER) END AS d_bsz,
    CASE WHEN regexp_matches(ask_pr, {_DEC_TEXT}) THEN try_cast(ask_pr AS DECIMAL(10,2)) END AS d_ask,
    CASE WHEN regexp_matches(ask_size, {_INT_TEXT}) THEN try_cast(ask_size AS INTEGER) END AS d_asz
  FROM u
),
v AS (
  SELECT *, coalesce(complete AND rec IN ('T', 'Q')
    AND (trade_dt IS NULL OR d_dt IS NOT NULL) AND (event_tm IS NULL OR d_tm IS NOT NULL)
    AND (seq IS NULL OR d_seq IS NOT NULL) AND (arrival IS NULL OR d_arr IS NOT NULL)
    AND (trade_pr IS NULL OR d_pr IS NOT NULL) AND (bid_pr IS NULL OR d_bid IS NOT NULL)
    AND (bid_size IS NULL OR d_bsz IS NOT NULL) AND (ask_pr IS NULL OR d_ask IS NOT NULL)
    AND (ask_size IS NULL OR d_asz IS NOT NULL), false) AS ok
  FROM t
)
SELECT CASE WHEN ok THEN d_dt END AS trade_dt, CASE WHEN ok THEN rec ELSE 'B' END AS rec_type,
       CASE WHEN ok THEN symbol END AS symbol, CASE WHEN ok THEN exchange END AS exchange,
       CASE WHEN ok THEN d_tm END AS event_tm, CASE WHEN ok THEN d_seq END AS event_seq_nb,
       CASE WHEN ok THEN d_arr END AS arrival_tm, CASE WHEN ok THEN d_pr END AS trade_pr,
       CASE WHEN ok THEN d_bid END AS bid_pr, CASE WHEN ok THEN d_bsz END AS bid_size,
       CASE WHEN ok THEN d_ask END AS ask_pr, CASE WHEN ok THEN d_asz END AS ask_size,
       CASE WHEN ok THEN rec ELSE 'B' END AS partition, CASE WHEN NOT ok THEN line END AS raw_line
FROM v
"""

CONSOLIDATED_QUOTES_SQL = f"""
WITH q AS (
  SELECT *, row_number() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm, event_seq_nb NULLS FIRST, exchange) AS i
  FROM ({CORRECTED_EVENTS_SQL})
  WHERE rec_type = 'Q' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL AND event_tm IS NOT NULL
),
e AS (SELECT DISTINCT trade_dt, symbol, exchange AS ex FROM q),
standing AS (
  SELECT trade_dt, symbol, i, ex, max(CASE WHEN exchange = ex THEN i END) OVER (PARTITION BY trade_dt, symbol, ex ORDER BY i) AS j
  FROM q JOIN e USING (trade_dt, symbol)
),
best AS (
  SELECT s.trade_dt, s.symbol, s.i, max(o.bid_pr) AS bid, min(o.ask_pr) AS ask,
         first(ex ORDER BY o.bid_pr DESC, ex) FILTER (o.bid_pr IS NOT NULL) AS bid_ex,
         first(ex ORDER BY o.ask_pr, ex) FILTER (o.ask_pr IS NOT NULL) AS ask_ex
  FROM standing s JOIN q o ON o.trade_dt = s.trade_dt AND o.symbol = s.symbol AND o.i = s.j GROUP BY ALL
)
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, ask_pr, bid, bid_ex, ask, ask_ex, ask - bid
FROM q JOIN best USING (trade_dt, symbol, i)
"""

EXECUTION_QUALITY_SQL = f"""
WITH t AS (
  SELECT trade_dt, symbol, exchange, event_tm, trade_pr FROM ({CORRECTED_EVENTS_SQL})
  WHERE rec_type = 'T' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND event_tm IS NOT NULL AND trade_pr IS NOT NULL
),
m AS (
  SELECT trade_dt, symbol, event_tm, bid, ask FROM ({CONSOLIDATED_QUOTES_SQL})
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, event_tm ORDER BY event_seq_nb DESC NULLS LAST, exchange DESC) = 1
),
met AS (
  SELECT t.*, bid, ask, 2 * abs(trade_pr - (bid + ask)::DOUBLE / 2) AS spread
  FROM t ASOF LEFT JOIN m ON t.trade_dt = m.trade_dt AND t.symbol = m.symbol AND t.event_tm >= m.event_tm
)
SELECT trade_dt, symbol, exchange, count(*), count(spread),
       count(*) FILTER (spread IS NOT NULL AND (trade_pr < bid OR trade_pr > ask)), avg(spread)
FROM met GROUP BY ALL
"""
