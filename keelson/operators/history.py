"""Every version of each trade and quote record, with the time in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.market import RECORD_KEY

RECORD = ["rec_type", *RECORD_KEY]
VALUES = ["trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"]


def record_versions(events: DataFrame) -> DataFrame:
    """One row per record and arrival time (``valid_from``, NULL with NULL) of trades and quotes.

    Versions that arrive together count as one, the one with the greatest prices, NULL lowest.
    """
    values = [F.when(F.col("rec_type") == ("T" if c == "trade_pr" else "Q"), F.col(c)).alias(c) for c in VALUES]
    live = events.where(F.col("rec_type").isin("T", "Q"))
    return merge_versions(live.select(*RECORD, F.col("arrival_tm").alias("valid_from"), *values))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Versions from several loads, again one per record and arrival; the order of loads is irrelevant."""
    best = versions.groupBy(*RECORD, "valid_from").agg(F.max(F.struct(*VALUES)).alias("best"))
    return best.select(*RECORD, "valid_from", "best.*")


def validity(versions: DataFrame) -> DataFrame:
    """Number each record's versions from 1 by arrival and end each one where the next begins.

    A NULL ``valid_from`` means from the beginning, a NULL ``valid_to`` that the version still holds.
    """
    by_arrival = Window.partitionBy(*RECORD).orderBy(F.asc_nulls_first("valid_from"))
    return versions.select(
        *RECORD,
        F.row_number().over(by_arrival).alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_arrival).alias("valid_to"),
        *VALUES,
    )


def state_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The trades and quotes as they were known at ``instant``: at most one version per record."""
    at = F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
