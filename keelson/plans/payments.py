"""Reports over landed payment messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.payment_rings import payment_rings
from keelson.sources.landed import landed_lines
from keelson.streaming.payments import landed_minute, parse_payments


def circular_payments_job(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Money that returns to its sender through two other accounts within ``hours``."""
    payments = parse_payments(landed_lines(spark, data_dir, "payments/"))
    return payment_rings(payments.withColumn("at", landed_minute()), hours)


CIRCULAR_PAYMENTS_SQL = r"""
WITH l AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j,
         regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})([0-9]{2})\.json$', ['day', 'h', 'm']) AS p
  FROM landed_lines WHERE starts_with(file_path, 'payments/')
),
p AS (
  SELECT j ->> '$.source' AS s, j ->> '$.target' AS t, try_cast(j ->> '$.amount' AS DECIMAL(18,2)) AS amount,
         try_cast(p.day || ' ' || p.h || ':' || p.m || ':00' AS TIMESTAMP) AS at
  FROM l
)
SELECT x.s, y.s, z.s, x.at, y.at, z.at, x.amount, y.amount, z.amount
FROM p x JOIN p y ON y.s = x.t AND y.at > x.at JOIN p z ON z.s = y.t AND z.t = x.s AND z.at > y.at
WHERE x.s <> x.t AND y.s <> y.t AND z.s <> z.t AND z.at <= x.at + INTERVAL 24 HOUR
"""
