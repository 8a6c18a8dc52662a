"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; the next stage gets
what was stored of it. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.jobs import tokenizer_path
from keelson.llm.line_dedup import dedup_lines
from keelson.llm.mixing import mix_sources
from keelson.llm.packing import pack_documents
from keelson.llm.quality import keep_good
from keelson.llm.simhash import drop_near_duplicates
from keelson.llm.text import stored
from keelson.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines seen earlier; those of which nothing is left go."""
    cut = dedup_lines(docs).where((F.col("deleted_lines") == 0) | (F.length("text") > 0)).drop("deleted_lines")
    return cut.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long"))).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that every source has its target weight."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 4096; over every 64 of them all sources are in proportion."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
