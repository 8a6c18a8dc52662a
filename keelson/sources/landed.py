"""Readers for the landing area: text lines of landed files, one row per line.

The landing table has ``file_path``, ``line_no`` and ``line``. A family of files is chosen
by path prefix, which the Parquet reader can push down as a string-prefix filter. The same
readers accept lines read straight from files by :func:`read_text_lines`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.joins import join_groups
from keelson.session import read_table, stored

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
#: How paths of local files may start.
LOCAL = r"^file:(//)?"


def landed_lines(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Lines of the landing table, optionally only those of files under ``prefix``."""
    df = read_table(spark, data_dir, "landed_lines")
    return lines_under(df, prefix) if prefix else df


def lines_under(lines: DataFrame, prefix: str, suffix: str | None = None) -> DataFrame:
    """Keep lines of files whose path starts with ``prefix`` (and ends with ``suffix``)."""
    out = lines.where(F.col("file_path").startswith(prefix))
    if suffix:
        out = out.where(F.col("file_path").endswith(suffix))
    return out


def read_text_lines(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every line of every file below ``root`` as (file_path, line_no, line).

    ``file_path`` is relative to ``root``. Lines end with a line feed, with or without a carriage
    return before it; an empty file has none. Large files are read in parts by several tasks. The
    lines are stored once, as each part's numbers start from the counts of the parts before it.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    path, part = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    read = reader.text(root, lineSep="\n").select(
        path.alias("path"), part.alias("part"), F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("line")
    )
    lines = stored(read, "text-lines")
    parts = lines.groupBy("path", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("path", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    numbered = join_groups(lines, starts, ["path", "part"]).select("path", (F.col("at") + F.col("start")).alias("line_no"), "line")
    base = re.escape(re.sub(LOCAL, "", root.rstrip("/")) + "/")
    rel = F.regexp_replace(F.regexp_replace("path", LOCAL, ""), "^" + base, "")
    return numbered.select(rel.alias("file_path"), "line_no", "line")
