"""File and database sources and sinks.

Every source and sink takes a Hadoop-style path or URI; storage credentials come from the
caller's Spark configuration. Table formats other than Parquet (Delta, for instance) are
a ``fmt`` argument and need their connector on the classpath.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import bind_schema

# ---- sources -------------------------------------------------------------------------

#: Headed CSV in which nothing gets lost: quotes are doubled inside quotes, line breaks may
#: stand in quotes, an empty field is NULL and a quoted empty one is empty text. A file whose
#: header differs from the first file's is an error. One task reads a file, unless the caller
#: says that no value holds a line break.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "\0",
    "enforceSchema": "false",
}


def _csv_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(line_breaks).lower())


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """A headed CSV read as text and bound to ``schema`` by snake-cased header name.

    Where no value holds a line break, ``line_breaks=False`` lets several tasks share a file.
    Binding by name (not position) keeps a file with reordered or extra columns correct;
    values that do not read as their type become NULL.
    """
    return bind_schema(_csv_reader(spark, line_breaks).csv(path), schema)


def scan_csv_inferred(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """A headed CSV with inferred types, at the cost of two extra passes over the data.

    A column gets another type than text only if every value can be written back as it
    stands in the file; leading zeros, for one, keep it text. ``line_breaks`` as above.
    """
    text = _csv_reader(spark, line_breaks).csv(path)
    guess = _csv_reader(spark, line_breaks).option("inferSchema", "true").csv(path).schema
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in text.columns]
    typed = [c.try_cast(f.dataType) for c, f in zip(columns, guess)]
    altered = text.agg(*[F.count_if(~c.eqNullSafe(t.cast("string"))).alias(str(i)) for i, (c, t) in enumerate(zip(columns, typed))])
    pick = zip(text.columns, columns, typed, altered.first())
    return text.select(*[(c if changed else t).alias(name) for name, c, t, changed in pick])


def scan_table(spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """A stored table. With its ``schema`` it can be read even where no row was ever written."""
    reader = spark.read.format(fmt)
    return reader.schema(schema).load(root).select(*schema.names) if schema else reader.load(root)


def scan_partition(
    spark: SparkSession, root: str, column: str, value, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """One partition of a partitioned table: the root is read and filtered, so the partition
    column survives and only the matching directories are listed and scanned."""
    return scan_table(spark, root, schema, fmt).where(F.col(column) == F.lit(value))


def scan_table_dates(
    spark: SparkSession, root: str, dates: Sequence, column: str = "trade_dt", schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Some dates of a date-partitioned table (partition pruning from the filter)."""
    values = [d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates]
    return scan_table(spark, root, schema, fmt).where(F.col(column).isin(*[F.lit(v) for v in values]))


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table over JDBC, read in parallel ranges of ``partition_column`` when given.
    Filters written after this call are pushed to the database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


# ---- sinks ---------------------------------------------------------------------------


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def sink_table_overwrite(df: DataFrame, path: str, partition_cols: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Replace a whole table, optionally partitioned."""
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)


def sink_replace_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], loaded: Sequence[dict[str, object]] = (), fmt: str = "parquet"
) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay untouched.

    ``loaded`` names partitions that ``df`` stands for, whether it has rows of them or not;
    those without rows are emptied. New files are written aside and take the place of the old
    ones when all are complete, so a load that fails leaves every partition as it was.

    A rebalance on the partition columns clusters rows so each task writes few files, while
    adaptive execution splits a partition value with too many rows across tasks (a plain
    repartition by date would send a whole day to one task).
    """
    rows = Observation()
    found = [reduce(lambda a, b: a & b, (F.col(c) == F.lit(v) for c, v in values.items())) for values in loaded]
    if found:
        df = df.observe(rows, *(F.count_if(here).alias(str(i)) for i, here in enumerate(found)))
    (
        df.hint("rebalance", *partition_cols)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )
    for i, values in enumerate(loaded):
        if not rows.get.get(str(i)):
            nothing = df.sparkSession.createDataFrame([], df.drop(*values).schema)
            folder = "/".join(f"{column}={values[column]}" for column in partition_cols)
            nothing.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").save(f"{path}/{folder}")


def sink_by_record_type(df: DataFrame, path: str, column: str = "partition") -> None:
    """Write one directory per record type in a single pass, replacing earlier output."""
    df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headed CSV."""
    df.write.mode(mode).option("header", "true").csv(path)


def sink_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One line per row of a single string column."""
    df.write.mode(mode).text(path)


def sink_jdbc_append(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10000
) -> None:
    """Append rows to a database table. Each task commits its own rows, so the load as a
    whole is not atomic."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def partition_audit(
    spark: SparkSession, path: str, values: Sequence[str] = ("T", "Q", "B"), column: str = "partition"
) -> DataFrame:
    """Rows per expected partition value of a written table, 0 for a value with no rows."""
    expected = spark.createDataFrame([(v,) for v in values], f"{column} string")
    stored = spark.read.schema(f"{column} string").parquet(path)
    counts = stored.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return expected.join(counts, column, "left").select(column, F.coalesce("rows", F.lit(0)).alias("rows"))
