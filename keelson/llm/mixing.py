"""Mix sources of documents to target weights.

Each source is a queue of documents in hashed order, repeated as often as its target
needs, and cut into blocks of about ``block_words`` words. A splitting tree deals the
blocks of all sources to output shards: at every node the left half of the shards gets a
multivariate-hypergeometric draw from the node's blocks, so shards differ by chance only
and the totals are exact. A shard's blocks of a source are a range of its permuted block
numbers, disjoint from all other shards. Inside a shard, documents are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1 << 16
BUCKET_WORDS = 1 << 20
SHARD_WORDS = 1 << 22
SEED = 11


def source_targets(
    sizes: list[int], weights: list[float], share: float = SHARE, most: int = MOST_REPEATS
) -> list[float]:
    """Words to take from each source: ``share`` of all words, divided by weight.

    No source gives more than ``most`` times its size; what it can't give is divided among
    the others by weight, again and again until none is above.
    """
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), list(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def shard_quotas(
    quotas: np.ndarray, shards: int, wanted: range, seed: int = SEED
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, first block, number of blocks)`` per source, for the shards in ``wanted``.

    Every node of the tree has its own random numbers, so tasks that walk to different
    shards agree on all nodes they share.
    """

    def walk(low: int, high: int, first: np.ndarray, quota: np.ndarray):
        if high <= wanted.start or low >= wanted.stop:
            return
        if high - low == 1:
            yield low, first, quota
            return
        middle = (low + high) // 2
        draws = int(quota.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(quota, draws, method="marginals")
        yield from walk(low, middle, first, left)
        yield from walk(middle, high, first + left, quota - left)

    yield from walk(0, shards, np.zeros_like(quotas), quotas)


def _coprime(rng: np.random.Generator, n: int) -> int:
    """A random factor that permutes 0..n-1 when multiplied modulo n."""
    while True:
        factor = int(rng.integers(1, max(n, 2)))
        if math.gcd(factor, n) == 1:
            return factor


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Which documents the mix takes, how often, and where each copy goes.

    One row per distinct row of ``docs``: ``doc_id, row_hash, copies`` (how often the row
    occurs), ``size, source_size, target`` and ``draws``, an array of ``(shard, place)``. Sources are ordered by code point, NULL
    last, and weigh ``weights`` in turn. Documents without words are never drawn. Repeated
    rows are drawn together. One row per source passes through the driver.
    """
    spark = docs.sparkSession
    sized = (
        docs.select("doc_id", "source", F.xxhash64(*docs.columns).alias("row_hash"), word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "row_hash", "size")
        .agg(F.count("*").alias("copies"), (F.col("size") * F.count("*")).alias("weight"))
    )
    found = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("words")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.words for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share, most_repeats)
    blocks = [max(1, math.ceil(t / block_words)) for t in targets]
    rng = np.random.default_rng(SEED)
    rows = [
        (r.source, i, s, t, max(1, s // BUCKET_WORDS), b, _coprime(rng, b), int(rng.integers(b)))
        for i, (r, s, t, b) in enumerate(zip(found, sizes, targets, blocks))
    ]
    columns = "of string, queue int, source_size long, target double, buckets long, blocks long, factor long, shift long"
    sources = spark.createDataFrame(rows, columns)

    queue = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "bucket", F.pmod(F.xxhash64("row_hash", F.lit(SEED)), "buckets")
    )
    sums = queue.groupBy("queue", "bucket").agg(F.sum("weight").alias("words"))
    earlier = Window.partitionBy("queue").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("queue", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("queue", "bucket").orderBy("row_hash", "doc_id")
    placed = queue.join(bases, ["queue", "bucket"]).withColumn(
        "start", F.col("base") + F.sum("weight").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("weight")
    )

    position = F.col("start") + F.col("repeat") * F.col("source_size")
    drawn = (
        placed.where("weight > 0")
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
        .where(position + F.col("weight") / 2 < F.col("target"))
        .withColumn("block", F.floor(position / block_words))
        .withColumn("block", (F.col("block") * F.col("factor") + F.col("shift")) % F.col("blocks"))
        .select("queue", "block", "repeat", "doc_id", "row_hash")
    )

    shards = max(1, math.ceil(sum(targets) / shard_words))
    quotas = np.array(blocks, np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                for shard, first, count in shard_quotas(quotas, shards, range(batch["id"].min(), batch["id"].max() + 1)):
                    yield pd.DataFrame({"queue": np.arange(len(quotas)), "shard": shard, "first": first, "n": count})

    ranges = spark.range(shards if blocks else 0).mapInPandas(deal, "queue int, shard long, first long, n long")
    dealt = ranges.where("n > 0").select("queue", "shard", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("block"))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("row_hash", "repeat", F.lit(SEED)), "row_hash", "doc_id", "repeat")
    draws = (
        drawn.join(dealt, ["queue", "block"])
        .select("doc_id", "row_hash", "shard", F.row_number().over(shuffled).alias("place"))
        .groupBy("doc_id", "row_hash")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "place"))).alias("draws"))
        .select(F.col("doc_id").alias("drawn_id"), F.col("row_hash").alias("drawn_hash"), "draws")
    )
    same = F.col("doc_id").eqNullSafe(F.col("drawn_id")) & (F.col("row_hash") == F.col("drawn_hash"))
    nothing = F.array().cast("array<struct<shard: bigint, place: int>>")
    return queue.join(draws, same, "left").select(
        "doc_id", "row_hash", "copies", "size", "source_size", "target", F.coalesce("draws", nothing).alias("draws")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: rows of ``docs``, repeated as drawn, one task per shard.

    Options are those of :func:`plan_mix`. Columns are unchanged.
    """
    plan = plan_mix(docs, **options).where(F.size("draws") > 0).select(
        F.col("doc_id").alias("drawn_id"), F.col("row_hash").alias("drawn_hash"), F.explode("draws").alias("draw")
    )
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64(*docs.columns).alias("row_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("drawn_id")) & (F.col("row_hash") == F.col("drawn_hash"))
    return keyed.join(plan, same).repartition("draw.shard").sortWithinPartitions("draw.shard", "draw.place").select("doc.*")
