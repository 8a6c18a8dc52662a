"""Deal documents to shards of equal size that keep linked documents together.

Method: balanced label propagation. All documents start in random shards. In each round every
group of linked documents votes for the shard that holds most of it, and its members ask to
move there; a group too large for one shard votes for several. A shard takes in as many as
its quota allows, the largest groups first. The rest, and then documents without links, fill
the room that is left in the others. Rounds end when they bring no more links together.

Requests are put in order and numbered by range partitioning. A document's new place follows
from its number and a few totals per shard, so no shard is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import stored
from keelson.operators.joins import join_stored

#: ``monotonically_increasing_id`` counts a partition's rows in its lowest bits.
ROW_BITS = 33


def _votes(placed: DataFrame, link: str, quota: int) -> DataFrame:
    """The ``vote`` of each group of two or more: its fullest shards, just enough to hold it."""
    in_shard = placed.where(F.col(link).isNotNull()).groupBy(link, "shard").agg(F.count("*").alias("n"))
    by_size = F.sort_array(F.collect_list(F.struct("n", (-F.col("shard")).alias("shard"))), asc=False)  # at most one per shard
    groups = in_shard.groupBy(link).agg(by_size.alias("shards"), F.sum("n").alias("members")).where("members > 1")
    fullest = F.slice("shards", F.lit(1), F.floor(F.col("members") / max(quota, 1)).cast("int") + 1)
    together = F.aggregate(fullest["n"], F.lit(0).cast("long"), lambda total, n: total + n)
    vote = F.struct(together.alias("together"), "members", F.transform(fullest, lambda s: -s["shard"]).alias("shards"), F.col(link).alias("group"))
    return groups.select(link, vote.alias("vote"))


def _take_in(requests: DataFrame, shards: int) -> DataFrame:
    """Give every document a ``shard`` and a ``slot`` in it, by the shard it ``wanted`` and the quotas."""
    order = [F.asc_nulls_last("wanted"), F.desc("members"), F.asc("group"), F.asc("tie"), F.asc("at")]
    lined_up = requests.repartitionByRange(*order).sortWithinPartitions(*order)
    lined_up = stored(lined_up.withColumn("place", F.monotonically_increasing_id()), "requests").withColumn("part", F.shiftright("place", ROW_BITS))
    parts = stored(lined_up.groupBy("part", "wanted").agg(F.min("place").alias("first"), F.count("*").alias("n")), "request-counts")
    earlier = Window.partitionBy("wanted").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", "wanted", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("start"))

    asked = {r.wanted: r.n for r in parts.groupBy("wanted").agg(F.sum("n").alias("n")).collect()}
    total = sum(asked.values())
    quota = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [min(asked.get(shard, 0), most) for shard, most in enumerate(quota)]
    turned_away = [0, *accumulate(asked.get(shard, 0) - n for shard, n in enumerate(taken))]
    room = [0, *accumulate(most - n for most, n in zip(quota, taken))]

    def of(values: list[int], shard: Column) -> Column:
        return F.get(F.array(*(F.lit(v).cast("long") for v in values)), shard)

    number = F.col("place") + F.col("start")  # among all that want the same shard
    wanted = F.coalesce("wanted", F.lit(shards))  # without links: last in line, and never taken in at once
    numbered = join_stored(lined_up, starts, ["part", "wanted"]).withColumns({"number": number, "taken": of([*taken, 0], wanted)})
    rest = F.when(F.col("number") >= F.col("taken"), of(turned_away, wanted) + F.col("number") - F.col("taken"))
    numbered = numbered.withColumn("rest", rest)
    filled = F.size(F.filter(F.array(*(F.lit(v).cast("long") for v in room[1:])), lambda end: end <= F.col("rest")))
    placed = numbered.withColumn("shard", F.when(F.col("rest").isNull(), F.col("wanted")).otherwise(filled).cast("int"))
    return placed.withColumn(
        "slot", F.when(F.col("rest").isNull(), F.col("number")).otherwise(of(taken, F.col("shard")) + F.col("rest") - of(room, F.col("shard")))
    )


def balance_shards(docs: DataFrame, link_by: Sequence[str], shards: int = 24) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, from 0 without gaps).

    Documents with equal values in a column of ``link_by`` are linked; NULL links nothing.
    Shards differ by one document at most, whatever the links are. A group larger than a shard
    fills several. All columns travel in every round: give keys, and join texts afterwards.
    Needs ``doc_id``; columns named ``shard`` or ``slot`` are replaced. Repeated rows each get a
    place of their own. An empty table stays empty.
    """
    links = [f"link_{i}" for i in range(len(link_by))]
    keys = ["doc", "tie", "at", *links]
    hashes = (F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(link) for link, c in zip(links, link_by))
    start = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id").alias("tie"), F.monotonically_increasing_id().alias("at"), *hashes)
    placed = stored(start.withColumn("shard", F.pmod("tie", F.lit(shards)).cast("int")), "documents")
    quota = placed.count() // shards
    best, fewest = None, None
    while True:
        votes = [stored(_votes(placed, link, quota), "votes") for link in links]
        apart = sum(v.agg(F.coalesce(F.sum(v.vote.members - v.vote.together), F.lit(0))).first()[0] for v in votes)
        if best is not None and apart >= fewest:
            break
        if "slot" in placed.columns:
            best, fewest = placed, apart
        requests = placed.select(*keys)
        for link, groups in zip(links, votes):
            requests = join_stored(requests, groups.withColumnRenamed("vote", f"vote_{link}"), [link], "left")
        vote = F.array_max(F.array(*(f"vote_{link}" for link in links)))
        wanted = F.get(vote["shards"], F.pmod("tie", F.size(vote["shards"])).cast("int"))
        requests = requests.select(*keys, wanted.alias("wanted"), vote["members"].alias("members"), vote["group"].alias("group"))
        placed = stored(_take_in(requests, shards).select(*keys, "shard", "slot"), "documents")
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return best.select(*own, "shard", "slot")
