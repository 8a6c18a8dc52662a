"""Products that are bought together."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.joins import join_groups
from keelson.session import stored

#: Products of one basket that a task pairs with as many others at a time.
PRODUCTS_PER_BLOCK = 1024


def baskets_of(orders: DataFrame, lines: DataFrame, eval_sets: tuple[str, ...] = ("prior", "train")) -> DataFrame:
    """The distinct ``(order_id, product_id)`` of orders in the given sets."""
    picked = orders.where(F.col("eval_set").isin(*eval_sets)).select("order_id")
    return lines.select("order_id", "product_id").distinct().join(picked, "order_id", "left_semi")


def frequent_pairs(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products found together in at least ``min_support`` of all baskets.

    ``baskets`` has distinct ``(order_id, product_id)`` rows. Returns ``product_a <
    product_b``, ``orders_together``, ``support``, ``confidence_ab``, ``confidence_ba`` and ``lift``.
    No baskets, no pairs.

    A pair is never more frequent than its products, so rare products are left out before
    pairing. How many remain depends on ``min_support`` and the usual basket, not on the number
    of baskets, and pairs are counted per task before they are shuffled. A large basket is cut
    into blocks of products, and each pair of blocks is a group of its own.
    """
    baskets = stored(baskets, "baskets")
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    least = max(1, int((Decimal(str(min_support)) * total).to_integral_value(ROUND_CEILING)))
    counts = stored(baskets.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= least), "frequent-products")

    rows = join_groups(baskets, counts, ["product_id"])
    crowded = rows.groupBy("order_id").agg(F.ceil(F.count("*") / PRODUCTS_PER_BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    rows = join_groups(rows, crowded, ["order_id"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))

    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = rows.select("order_id", F.col("block").alias("block_a"), every.alias("block_b"), F.col("product_id").alias("product_a"))
    right = rows.select("order_id", every.alias("block_a"), F.col("block").alias("block_b"), F.col("product_id").alias("product_b"))
    together = (
        left.join(right, ["order_id", "block_a", "block_b"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= least)
    )

    def share(part: Column, whole: Column | int) -> Column:
        return part.cast("double") / whole

    a, b = (counts.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    support = share(F.col("orders_together"), total)
    return together.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_together", support.alias("support"),
        share(F.col("orders_together"), F.col("n_a")).alias("confidence_ab"), share(F.col("orders_together"), F.col("n_b")).alias("confidence_ba"),
        (support / (share(F.col("n_a"), total) * share(F.col("n_b"), total))).alias("lift"),
    )
