"""A model that tells from an order whether it belongs to an active subscription.

Numbers and truth values are features as they are; each frequent text value is a feature of its
own. A forest of shallow trees learns from them. Fitted models are stored and loaded with
Spark's own ``PipelineModel``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import text_columns

MOST_TEXT_VALUES = 256
#: Stands for a missing number; trees tell it from all real ones.
MISSING = -1e15


def _prepared(df: DataFrame, features: list[str]) -> DataFrame:
    """``df`` with its numbers filled up and ``texts``, a list of ``column=value``."""
    texts = text_columns(df.select(*features))
    numbers = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING)).alias(f"number_{c}") for c in features if c not in texts]
    values = F.array_compact(F.array(F.lit(None).cast("string"), *(F.concat(F.lit(f"{c}="), c) for c in texts)))
    return df.select("*", *numbers, values.alias("texts"))


def train_model(train: DataFrame, features: list[str], label: str = "label", seed: int = 42) -> PipelineModel:
    """Fit the model on labelled rows.

    Rows are put in a fixed order first, so the same rows give the same model whatever order
    they come in.
    """
    parts = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target = {"ml_attr": {"type": "nominal", "vals": ["false", "true"], "name": "target"}}
    rows = train.repartition(parts, *features).sortWithinPartitions(*features, label)
    rows = _prepared(rows, features).withColumn("target", F.col(label).cast("double").alias("target", metadata=target))
    numbers = [c for c in rows.columns if c.startswith("number_")]
    forest = RandomForestClassifier(
        labelCol="target", featuresCol="features", numTrees=20, maxDepth=6, maxBins=256, minWeightFractionPerNode=0.005,
        featureSubsetStrategy="all", subsamplingRate=0.7, seed=seed,
    )
    frequent = CountVectorizer(inputCol="texts", outputCol="text_features", vocabSize=MOST_TEXT_VALUES, binary=True)
    together = VectorAssembler(inputCols=[*numbers, "text_features"], outputCol="features")
    return Pipeline(stages=[frequent, together, forest]).fit(rows)


def score_orders(orders: DataFrame, features: list[str], model: PipelineModel) -> DataFrame:
    """``orders`` with the ``probability`` of a true label; missing and unknown values are scored, too."""
    scored = model.transform(_prepared(orders, features))
    return scored.select(*orders.columns, vector_to_array("probability")[1].alias("probability"))


def feature_influence(model: PipelineModel, spark) -> DataFrame:
    """``feature, influence``: the share of each column in what the model learned, largest first."""
    frequent, together, forest = model.stages
    names = [c.removeprefix("number_") for c in together.getInputCols()[:-1]] + [v.split("=", 1)[0] for v in frequent.vocabulary]
    shares = dict.fromkeys(names, 0.0)
    for name, share in zip(names, forest.featureImportances.toArray()):
        shares[name] += float(share)
    return spark.createDataFrame(sorted(shares.items(), key=lambda s: (-s[1], s[0])), "feature string, influence double")


def model_quality(scored: DataFrame, label: str = "label") -> DataFrame:
    """One row: number of ``rows``, ``accuracy`` and mean ``log_loss`` of scored rows; NULL figures without rows."""
    right = F.when(F.col(label), F.col("probability")).otherwise(1 - F.col("probability"))
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg((F.col(label) == (F.col("probability") > 0.5)).cast("int")).alias("accuracy"),
        F.avg(-F.log(F.greatest(right, F.lit(1e-15)))).alias("log_loss"),
    )
