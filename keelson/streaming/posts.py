"""Social posts: project id, user name, text and creation time from landed post messages
read as a stream, appended to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.session import fresh_path
from keelson.sources.files import scan_table
from keelson.streaming.common import drain, stream_landed_lines

POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType()), T.StructField("username", T.StringType())])),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

OUTPUT_COLUMNS = ["file_path", "line_no", "id", "username", "text", "created_at"]


def parse_post_time(text) -> F.Column:
    """'EEE MMM dd HH:mm:ss +0000 yyyy' as UTC wall-clock TIMESTAMP_NTZ.

    Spark does not parse day names, so the leading 'EEE ' is checked by shape and dropped;
    the remaining fields are rebuilt as 'yyyy-MMM-dd HH:mm:ss' text and parsed."""
    pattern = r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) \+0000 ([0-9]{4})$"
    months = F.create_map(
        *[
            x
            for i, m in enumerate(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])
            for x in (F.lit(m), F.lit(f"{i + 1:02d}"))
        ]
    )
    month = months[F.regexp_extract(text, pattern, 1)]
    stamp = F.concat_ws(
        " ",
        F.concat_ws("-", F.regexp_extract(text, pattern, 4), month, F.regexp_extract(text, pattern, 2)),
        F.regexp_extract(text, pattern, 3),
    )
    return F.when(text.rlike(pattern) & month.isNotNull(), stamp.try_cast("timestamp_ntz"))


def project_posts(lines: DataFrame) -> DataFrame:
    post = F.from_json(F.col("line"), POST_SCHEMA)
    return lines.select(
        "file_path",
        "line_no",
        post["id"].alias("id"),
        post["user"]["username"].alias("username"),
        post["text"].alias("text"),
        parse_post_time(post["created_at"]).alias("created_at"),
    )


def stream_posts(spark: SparkSession, data_dir: str, table_dir: str, checkpoint: str) -> DataFrame:
    """Append projected posts to the table at ``table_dir`` and return the table."""
    projected = project_posts(stream_landed_lines(spark, data_dir, "posts/"))
    writer = projected.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    drain(writer, checkpoint)
    return scan_table(spark, table_dir, projected.schema)


def stream_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "posts")
    return stream_posts(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
