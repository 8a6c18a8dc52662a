"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys`` with the two middle values of ``value``, ``low`` and ``high``; they are equal where the count is odd.

    NULL values don't count; groups without others are missing. Equal values are counted before they
    are put in order, so a busy group is as large as its number of different values.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)) * 2
    ranked = counts.select(*keys, value, upto.alias("upto"), F.sum("n").over(group).alias("total"))
    middle = {"low": F.col("upto") >= F.col("total"), "high": F.col("upto") > F.col("total")}
    return ranked.groupBy(*keys).agg(*(F.min(F.when(found, F.col(value))).alias(name) for name, found in middle.items()))
