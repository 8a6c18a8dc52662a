"""Jobs over a folder of tables: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.chunk_dedup import dedup_passages
from keelson.llm.line_dedup import dedup_lines
from keelson.llm.mixing import plan_mix
from keelson.llm.packing import pack_documents
from keelson.llm.pii import KINDS, find_personal_data
from keelson.llm.quality import judge_quality
from keelson.llm.sharding import balance_shards
from keelson.llm.simhash import near_duplicate_groups
from keelson.llm.token_files import read_token_files, write_token_files
from keelson.session import fresh_path, read_table


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """A tokenizer file in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's target.

    A repeated row is listed as often as it occurs.
    """
    plan = plan_mix(read_table(spark, data_dir, "documents")).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    taken = F.col("size") * F.size("draws")
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the later copies of repeated runs of lines."""
    docs = read_table(spark, data_dir, "documents")
    return dedup_lines(docs.select("doc_id", "text"))


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def passage_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated passages."""
    return dedup_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files say of each."""
    folder = fresh_path(spark, "tokens")
    name = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    files = write_token_files(read_table(spark, data_dir, "documents"), name, folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches per kind, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def rank(span: Column) -> Column:
        return F.struct(F.array_position(F.lit(KINDS), span["kind"]).alias("rank"), span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    every = F.sort_array(F.transform(F.concat("base", "added"), rank))
    return found.select(
        "doc_id", *map(number, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(every).alias("spans"), F.size("added").alias("n_added")
    )


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; equal texts stay together, and counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    return balance_shards(docs, ["text_hash"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
