"""Product pairs, customer segments and the subscription model. All rows are made up for the tests."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from keelson.operators.baskets import frequent_pairs
from keelson.operators.segments import segment_rows
from keelson.plans import retail
from pyspark.sql import functions as F


def test_pairs_equal_counting_all(spark):
    rng = random.Random(1)
    baskets = {i: set(rng.choices(range(40), k=rng.randint(1, 9))) for i in range(300)}
    rows = [(i, p) for i, products in baskets.items() for p in products]
    got = {(r.product_a, r.product_b): r for r in frequent_pairs(spark.createDataFrame(rows, "order_id long, product_id long"), 0.03).collect()}
    single = Counter(p for _, p in rows)
    want = {pair: n for pair, n in Counter(c for b in baskets.values() for c in combinations(sorted(b), 2)).items() if n >= 9}
    assert {pair: r.orders_together for pair, r in got.items()} == want and want
    for (a, b), r in got.items():
        assert r.support == want[a, b] / 300 and r.confidence_ab == want[a, b] / single[a]
        assert math.isclose(r.lift, 300 * want[a, b] / (single[a] * single[b]))


def test_a_very_large_basket(spark):
    large = spark.range(3_000).select(F.lit(1).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    small = spark.createDataFrame([(i, p) for i in range(2, 100) for p in (3, 2_999)], "order_id long, product_id long")
    found = frequent_pairs(large.union(small), 0.01).agg(F.count("*"), F.max(F.struct("orders_together", "product_a", "product_b"))).first()
    assert found[0] == 3_000 * 2_999 // 2 and tuple(found[1]) == (99, 3, 2_999)


def check_segments(rows, figures, k):
    spread = [(sum(c) / len(c), (sum(x * x for x in c) / len(c) - (sum(c) / len(c)) ** 2) ** 0.5) for c in zip(*(figures(r) for r in rows))]
    points = [(r.segment, [(x - m) / d if d > 1e-9 else 0 for x, (m, d) in zip(figures(r), spread)]) for r in rows]
    groups = {s: [p for t, p in points if t == s] for s in range(1, k + 1)}
    assert all(groups.values()) and sum(map(len, groups.values())) == len(rows)
    centres = {s: [sum(c) / len(c) for c in zip(*g)] for s, g in groups.items()}
    near = sum(math.dist(p, centres[s]) <= min(math.dist(p, c) for c in centres.values()) + 1e-9 for s, p in points)
    assert near >= 0.99 * len(rows)
    assert len({(tuple(figures(r)), r.segment) for r in rows}) == len({tuple(figures(r)) for r in rows})


def test_customers_are_nearest_to_their_own_segment(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = retail.customer_segments_job(spark, folder).collect()
        assert len({r.user_id for r in rows}) == len(rows)
        check_segments(rows, lambda r: (r.orders, r.avg_gap_days, r.value), 4)


def test_few_distinct_customers(spark):
    rows = spark.createDataFrame([(i, float(i % 3), 7.0) for i in range(50)] + [(99, None, 7.0)], "id int, a double, b double")
    for k in (3, 9):
        found = segment_rows(rows, ["a", "b"], k).collect()
        assert len({r.segment for r in found}) == min(k, 4)  # a missing figure counts as the mean
        assert len({r.segment for r in found if r.a == 1.0}) == 1
    assert segment_rows(rows.limit(0), ["a", "b"]).collect() == []


def pet_like(spark, folder, label):
    orders = spark.read.parquet(f"{folder}/pet_orders.parquet").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(5))))
    orders = orders.withColumn("total_web_sessions", F.pmod(F.xxhash64("copy", "pet_id", "pet_order_number", "wet_kcal"), F.lit(1000)))
    return orders.drop("copy").withColumn("pet_has_active_subscription", label)


@pytest.mark.parametrize("rule", ["total_web_sessions < 370", "rand(5) < 0.8"])
def test_model_learns_rules_and_no_noise(spark, sf001, tmp_path, rule):
    pet_like(spark, sf001, F.expr(rule)).write.parquet(str(tmp_path / "orders"))
    orders = spark.read.parquet(str(tmp_path / "orders"))
    scored = retail.subscription_model(orders, str(tmp_path)).toPandas()
    assert len(scored) == orders.count() and scored.probability.between(0, 1).all()
    quality = spark.read.parquet(str(tmp_path / "quality")).first()
    test, share = scored[scored.split == "test"], scored[scored.split == "train"].label.mean()
    usual = -(test.label * math.log(share) + ~test.label * math.log(1 - share)).mean()
    assert quality.rows == len(test) >= 1000 and quality.log_loss <= usual + 0.02
    influence = spark.read.parquet(str(tmp_path / "influence")).orderBy(F.desc("influence")).first()
    if "sessions" in rule:
        assert quality.accuracy >= 0.95 and influence.feature == "total_web_sessions"
    again = retail.subscription_model(orders.repartition(3), str(tmp_path / "again")).toPandas()
    keys = ["customer_id", "pet_id", "pet_order_number", "split", "label", "probability"]
    a, b = (df.sort_values(keys).probability.to_numpy() for df in (scored, again))
    assert abs(a - b).max() < 0.001
    new = orders.limit(5).withColumn("pet_food_tier", F.lit("never seen")).withColumn("wet_kcal", F.lit(None).cast("double"))
    assert all(0 <= r.probability <= 1 for r in retail.score_new_orders(new, str(tmp_path)).collect())
