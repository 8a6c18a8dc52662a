"""The stored history of market corrections: loads add to it, any past state can be read from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.history import RECORD, VALUES, merge_versions, record_versions, validity
from keelson.session import fresh_path, read_table, stored
from keelson.sources.feeds import EVENT_SCHEMA
from keelson.sources.files import scan_table, sink_replace_partitions

HISTORY_SCHEMA = T.StructType(
    [EVENT_SCHEMA[c] for c in RECORD]
    + [T.StructField("version", T.IntegerType()), *(T.StructField(c, T.TimestampNTZType()) for c in ("valid_from", "valid_to"))]
    + [EVENT_SCHEMA[c] for c in VALUES]
)


def add_to_history(events: DataFrame, history_dir: str) -> DataFrame:
    """Add newly arrived ``events`` to the history under ``history_dir``; return all of it read back.

    The history is stored by trade date. Only dates that the events touch are read, merged and
    replaced, once all their new files are complete. Events may come late, twice or in any order:
    the history depends only on which events have been added so far.
    """
    spark = events.sparkSession
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").partitionBy("trade_dt").parquet(history_dir)
    history = scan_table(spark, history_dir, HISTORY_SCHEMA)
    new = record_versions(events)
    # One value per trade date of the load.
    dates = [row[0] for row in events.where("rec_type IN ('T', 'Q')").select("trade_dt").distinct().collect()]
    touched = F.col("trade_dt").isin([d for d in dates if d is not None])
    if None in dates:
        touched = touched | F.col("trade_dt").isNull()
    merged = merge_versions(history.where(touched).select(new.columns).unionByName(new))
    # The partitions are still being read here, so their new rows are completed aside.
    sink_replace_partitions(stored(validity(merged), "history"), history_dir, ["trade_dt"])
    return scan_table(spark, history_dir, HISTORY_SCHEMA)


def correction_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all market events: the backlog first, then what arrived on the last day."""
    events = read_table(spark, data_dir, "market_events")
    last_day = F.to_date(F.lit(events.agg(F.max("arrival_tm")).first()[0]))
    is_new = F.coalesce(F.col("arrival_tm") >= last_day.cast("timestamp_ntz"), F.lit(False))
    folder = fresh_path(spark, "history")
    add_to_history(events.where(~is_new), folder)
    return add_to_history(events.where(is_new), folder)


CORRECTION_HISTORY_SQL = """
WITH v AS (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
         CASE WHEN rec_type = 'T' THEN trade_pr END AS trade_pr, CASE WHEN rec_type = 'Q' THEN bid_pr END AS bid_pr,
         CASE WHEN rec_type = 'Q' THEN bid_size END AS bid_size, CASE WHEN rec_type = 'Q' THEN ask_pr END AS ask_pr,
         CASE WHEN rec_type = 'Q' THEN ask_size END AS ask_size
  FROM market_events WHERE rec_type IN ('T', 'Q')
),
one AS (
  SELECT * FROM v QUALIFY row_number() OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm
    ORDER BY trade_pr DESC NULLS LAST, bid_pr DESC NULLS LAST, bid_size DESC NULLS LAST, ask_pr DESC NULLS LAST,
             ask_size DESC NULLS LAST) = 1
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, row_number() OVER w AS version,
       arrival_tm AS valid_from, lead(arrival_tm) OVER w AS valid_to, trade_pr, bid_pr, bid_size, ask_pr, ask_size
FROM one
WINDOW w AS (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb ORDER BY arrival_tm NULLS FIRST)
"""
