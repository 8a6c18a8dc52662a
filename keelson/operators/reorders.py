"""Which of the products that a customer bought before will be in their next order.

A logistic model learns from how often and how lately the customer bought a product, and from how
often customers in general come back to it. Each frequent number of purchases has a weight of
its own, so the model also follows habits that don't simply grow with that number.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.joins import join_groups

#: Numbers of purchases with a weight of their own, the most frequent ones.
MOST_TIMES = 256
NUMBERS = ["log_times", "share", "recency", "loyalty"]


def reorder_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """A row for each train or test order and each product in the same customer's earlier prior orders.

    Beside ``order_id, user_id, eval_set, product_id``: the number of earlier orders with the product
    (``times``), its ``share`` of all earlier ones, its ``recency`` (1 if it was in the order
    just before), the product's ``loyalty`` (share of its purchases that were not a customer's
    first), and whether the order holds it (``bought``). Products listed twice in an order count once.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    is_prior = F.col("eval_set") == "prior"
    bought = baskets.join(orders.where(is_prior), "order_id").groupBy("user_id", "product_id", "order_number").agg(F.count("*").alias("n"))
    # each row holds from the order after it up to the next with the product, so a later order meets one row per product
    in_turn = Window.partitionBy("user_id", "product_id").orderBy("order_number")
    history = bought.select(
        F.col("user_id").alias("buyer"), "product_id", F.col("order_number").alias("last"),
        F.lead("order_number").over(in_turn).alias("next"), F.sum("n").over(in_turn).alias("times"),
    )
    before = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(Window.unboundedPreceding, -1)
    targets = orders.withColumn("earlier", F.count_if(is_prior).over(before)).where(F.col("eval_set").isin("train", "test"))
    number = F.col("order_number")
    in_force = (F.col("user_id") == F.col("buyer")) & (number > F.col("last")) & (F.col("next").isNull() | (number <= F.col("next")))
    rows = targets.join(history, in_force).join(baskets.withColumn("bought", F.lit(True)), ["order_id", "product_id"], "left")
    customers = bought.groupBy("product_id", "user_id").agg(F.sum("n").alias("n")).groupBy("product_id")
    loyalty = customers.agg((1 - F.count("*") / F.sum("n")).alias("loyalty"))
    return join_groups(rows, loyalty, ["product_id"]).select(
        "order_id", "user_id", "eval_set", "product_id", "times", (F.col("times") / F.col("earlier")).alias("share"),
        (1 / (number - F.col("last"))).alias("recency"), "loyalty", F.coalesce("bought", F.lit(False)).alias("bought"),
    )


def _prepared(candidates: DataFrame) -> DataFrame:
    return candidates.withColumns({"log_times": F.log("times"), "each_times": F.array(F.col("times").cast("string"))})


def train_reorder_model(candidates: DataFrame) -> PipelineModel:
    """Fit the model on candidates; all weights are held near zero as by one observation each."""
    rows = _prepared(candidates).withColumn("target", F.col("bought").cast("double"))
    return Pipeline(
        stages=[
            CountVectorizer(inputCol="each_times", outputCol="times_features", vocabSize=MOST_TIMES, binary=True),
            VectorAssembler(inputCols=[*NUMBERS, "times_features"], outputCol="features"),
            LogisticRegression(labelCol="target", regParam=1 / max(rows.count(), 1), standardization=False, maxIter=200, tol=1e-8),
        ]
    ).fit(rows)


def rank_reorders(scored: DataFrame) -> DataFrame:
    """``scored`` with the ``rank`` of each product in its order: the most probable first, then by ``product_id``."""
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("probability"), "product_id")))


def score_reorders(candidates: DataFrame, model: PipelineModel) -> DataFrame:
    """``candidates`` with the ``probability`` that the order holds the product."""
    scored = model.transform(_prepared(candidates))
    return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("probability"))
