"""Money arithmetic kept in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_interest(amount: Column, percent_rate: Column, years: Column) -> Column:
    """amount x percent rate per year x years / 100, as DECIMAL(38,6); NULL if any is NULL.

    Multiplying by 0.01 instead of dividing keeps every step an exact decimal product.
    """
    product = amount * percent_rate * years.cast("decimal(10,0)") * F.lit(0.01).cast("decimal(3,2)")
    return product.cast("decimal(38,6)")
