"""Payment routing: classify landed payment messages by a fraud rule and route each to a
'valid' or 'suspicious' output.

The route is a ``topic`` column and the sink is partitioned by it, so one exactly-once
file sink (with its checkpoint) produces both outputs; a Kafka sink would take the same
``topic`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import fresh_path
from keelson.sources.files import scan_table
from keelson.streaming.common import drain, stream_landed_lines

# The amount is read as a decimal, exact for a number of any size and for a numeric string.
PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
    ]
)

OUTPUT_COLUMNS = ["file_path", "line_no", "source", "target", "amount", "currency", "topic"]


def parse_payments(lines: DataFrame) -> DataFrame:
    """Payment lines to (file_path, line_no, source, target, amount, currency, is_object).

    amount is the JSON number or numeric string as DECIMAL(18,2), otherwise NULL."""
    msg = F.from_json(F.col("line"), PAYMENT_SCHEMA)
    is_object = F.json_object_keys(F.col("line")).isNotNull()
    return lines.select(
        "file_path",
        "line_no",
        F.when(is_object, msg["source"]).alias("source"),
        F.when(is_object, msg["target"]).alias("target"),
        F.when(is_object, msg["amount"]).alias("amount"),
        F.when(is_object, msg["currency"]).alias("currency"),
        is_object.alias("_is_object"),
    )


def threshold_rule(threshold: str = "200.00") -> Column:
    """Suspicious when amount >= threshold."""
    return F.col("amount") >= F.lit(threshold).cast("decimal(18,2)")


def route(payments: DataFrame, rule: Column, valid: str = "valid", suspicious: str = "suspicious") -> DataFrame:
    """Add ``topic``: suspicious when the rule holds, the message is not a JSON object, or the
    verdict is NULL; otherwise valid."""
    verdict = F.when(F.col("_is_object"), rule)
    topic = F.when(verdict == F.lit(False), F.lit(valid)).otherwise(F.lit(suspicious))
    return payments.withColumn("topic", topic).select(*OUTPUT_COLUMNS)


def stream_fraud_routing(
    spark: SparkSession, data_dir: str, output_dir: str, checkpoint: str, rule: Column | None = None
) -> DataFrame:
    """Run the routing stream over all landed payment messages and return both outputs,
    read back from the sink (only committed files count)."""
    lines = stream_landed_lines(spark, data_dir, "payments/")
    routed = route(parse_payments(lines), rule if rule is not None else threshold_rule())
    writer = routed.writeStream.format("parquet").option("path", output_dir).partitionBy("topic").outputMode("append")
    drain(writer, checkpoint)
    return scan_table(spark, output_dir, routed.schema)


def landed_minute() -> Column:
    """The minute in a ``file_path`` that ends in ``/<yyyy-MM-dd>/<HHmm>.json``, NULL in others."""
    landed = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})([0-9]{2})\.json$"
    day, hour, minute = (F.regexp_extract("file_path", landed, i) for i in (1, 2, 3))
    return F.concat(day, F.lit(" "), hour, F.lit(":"), minute).try_cast("timestamp_ntz")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Payments, their total amount and the suspicious ones per hour and currency.

    ``payments`` are routed payments; the hour comes from a path ending in
    ``/<yyyy-MM-dd>/<HHmm>.json`` and is NULL without one. Currencies are compared in upper case.
    """
    time = landed_minute()
    start = time - F.make_dt_interval(mins=F.minute(time))
    return payments.groupBy(start.alias("window_start"), F.upper("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("topic") == "suspicious").alias("suspicious_payments"),
    )


def stream_payment_totals(spark: SparkSession, data_dir: str, output_dir: str, checkpoint: str) -> DataFrame:
    """Keep the payment totals up to date over a stream and return them as they stand.

    The totals are streaming state, one row per hour and currency, so a late message still
    counts in its hour. Every micro-batch replaces the stored totals; one that was cut short
    is done again after a restart, with the same result.
    """
    totals = payment_totals(route(parse_payments(stream_landed_lines(spark, data_dir, "payments/")), threshold_rule()))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    drain(totals.writeStream.outputMode("complete").foreachBatch(store), checkpoint)
    return spark.read.schema(totals.schema).parquet(output_dir)


def stream_payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "payment_totals")
    return stream_payment_totals(spark, data_dir, f"{root}/totals", f"{root}/checkpoint")


def stream_fraud_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "payments")
    return stream_fraud_routing(spark, data_dir, f"{root}/out", f"{root}/checkpoint")
