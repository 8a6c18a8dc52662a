from keelson.operators.joins import join_groups
from keelson.sources.files import scan_csv_inferred
from pyspark.sql import functions as F


def test_busy_keys_are_split(spark):
    """One key has most rows; with low limits Spark must deal them to several tasks."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {name: spark.conf.get(name, None) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 5 > 0, 7).otherwise(F.col("id")).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        joined = join_groups(rows, rows.groupBy("key").agg(F.count("*").alias("n")), ["key"])
        assert {(r.key, r.n) for r in joined.where("n > 1").collect()} == {(7, 48_000)}
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_missing_keys_match(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (3, 4)], "key int, v int")
    joined = join_groups(rows, rows.groupBy("key").agg(F.sum("v").alias("total")), ["key"])
    assert {tuple(r) for r in joined.collect()} == {(None, 1, 3), (None, 2, 3), (3, 4, 4)}


def test_csv_files_are_shared_by_tasks(spark, tmp_path):
    rows = spark.range(3000).select("id", F.lit('say "x, y"').alias("text"))
    rows.coalesce(1).write.option("header", "true").option("escape", '"').csv(str(tmp_path / "csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        whole, shared = (scan_csv_inferred(spark, str(tmp_path / "csv"), b) for b in (True, False))
        assert shared.rdd.getNumPartitions() > whole.rdd.getNumPartitions()
        assert whole.schema == shared.schema and sorted(whole.collect()) == sorted(shared.collect()) == sorted(rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
