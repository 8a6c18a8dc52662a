"""Shared pieces of the streaming jobs: stream sources over landed tables and a runner
that drains a stream to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from keelson.session import table_path
from keelson.sources.landed import LANDED_SCHEMA


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, max_files_per_trigger: int | None = None):
    """A Parquet table of ``data_dir`` read as a file stream with a declared schema.

    A table stored as a folder of files is streamed from that folder; a table stored as a
    single file is streamed from its parent folder restricted to that file name, since the
    file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_landed_lines(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    """Landed lines under ``prefix`` as a stream."""
    from pyspark.sql import functions as F

    lines = stream_table(spark, data_dir, "landed_lines", LANDED_SCHEMA)
    return lines.where(F.col("file_path").startswith(prefix))


def drain(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a stream over all data available now, then stop. Restarting with the same
    ``checkpoint`` continues after the last committed batch, so a rerun adds nothing twice."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
