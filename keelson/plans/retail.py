"""Grocery and pet-food jobs over a data folder (grocery_* tables and pet_orders)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import profiling as P
from keelson.operators import retail as R
from keelson.operators.baskets import baskets_of, frequent_pairs
from keelson.operators.reorders import rank_reorders, reorder_candidates, score_reorders, train_reorder_model
from keelson.operators.segments import customer_figures, segment_rows
from keelson.operators.subscriptions import feature_influence, model_quality, score_orders, train_model
from keelson.session import fresh_path, read_table, stored
from keelson.sources.files import scan_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def aisle_search_job(spark, data_dir, pattern: str = "dog"):
    return R.aisle_search(_t(spark, data_dir, "grocery_aisles"), pattern)


def products_in_aisle_job(spark, data_dir, aisle_id: int = 40):
    return R.products_in_aisle(_t(spark, data_dir, "grocery_products"), aisle_id)


def product_catalog_job(spark, data_dir):
    return R.product_catalog(
        _t(spark, data_dir, "grocery_products"),
        _t(spark, data_dir, "grocery_aisles"),
        _t(spark, data_dir, "grocery_departments"),
    )


def order_lines_job(spark, data_dir):
    return R.order_lines_of(
        _t(spark, data_dir, "grocery_orders"),
        _t(spark, data_dir, "grocery_lines"),
        _t(spark, data_dir, "grocery_products"),
        "prior",
    )


def aisle_purchases_job(spark, data_dir, aisle_id: int = 40):
    return R.aisle_purchases(
        _t(spark, data_dir, "grocery_orders"),
        _t(spark, data_dir, "grocery_lines"),
        _t(spark, data_dir, "grocery_products"),
        aisle_id,
    )


def top_products_job(spark, data_dir):
    return R.top_names(aisle_purchases_job(spark, data_dir), 15)


def top_product_purchases_job(spark, data_dir):
    return R.top_product_purchases(aisle_purchases_job(spark, data_dir), 15)


def customer_lifetime_value_job(spark, data_dir):
    return R.value_per(order_lines_job(spark, data_dir), "user_id")


def product_sales_job(spark, data_dir):
    return R.value_per(order_lines_job(spark, data_dir), "product_id")


def orders_by_hour_job(spark, data_dir):
    return R.orders_by_hour(_t(spark, data_dir, "grocery_orders"))


def products_by_department_job(spark, data_dir):
    return R.products_by_department(_t(spark, data_dir, "grocery_products"), _t(spark, data_dir, "grocery_departments"))


def frequent_product_pairs_job(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Products often bought together, with their names (NULL outside the catalog)."""
    pairs = frequent_pairs(baskets_of(_t(spark, data_dir, "grocery_orders"), _t(spark, data_dir, "grocery_lines")), min_support)
    names = _t(spark, data_dir, "grocery_products")
    for x in "ab":
        pairs = pairs.join(names.select(F.col("product_id").alias(f"product_{x}"), F.col("product_name").alias(f"name_{x}")), f"product_{x}", "left")
    return pairs.select("product_a", "product_b", "name_a", "name_b", "orders_together", "support", "confidence_ab", "confidence_ba", "lift")


def repair_grocery_lines(lines: DataFrame, orders: DataFrame, products: DataFrame, output_dir: str) -> DataFrame:
    """Fill missing prices and quantities of order lines and set lines aside that can't be right.

    Stores under ``output_dir`` the ``missing`` values per column before the repair, and all ``lines``
    by ``table``: ``clean`` ones and those in ``quarantine``, with their reason. Returns both kinds.
    """
    P.null_profile(lines.distinct()).write.mode("overwrite").parquet(f"{output_dir}/missing")
    repaired = R.repair_lines(lines, orders, products)
    repaired = repaired.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    # One pass writes both tables: each has a folder of its own.
    repaired.write.mode("overwrite").partitionBy("table").parquet(f"{output_dir}/lines")
    return scan_table(lines.sparkSession, f"{output_dir}/lines", repaired.schema).drop("table")


def grocery_line_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, orders, products = (_t(spark, data_dir, f"grocery_{name}") for name in ("lines", "orders", "products"))
    return repair_grocery_lines(lines, orders, products, fresh_path(spark, "line-repair"))


def customer_segments_job(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Grocery customers in ``k`` segments by number of orders, days between them and spending."""
    figures = customer_figures(_t(spark, data_dir, "grocery_orders"), customer_lifetime_value_job(spark, data_dir))
    return segment_rows(stored(figures, "customer-figures"), ["orders", "avg_gap_days", "value"], k)


# ---- pet-food orders -------------------------------------------------------------------


def pet_orders(spark, data_dir):
    return _t(spark, data_dir, "pet_orders")


def customer_summary_job(spark, data_dir):
    return R.customer_summary(pet_orders(spark, data_dir))


def top_customers_job(spark, data_dir):
    return R.top_customers(pet_orders(spark, data_dir), 10)


def repeat_order_distribution_job(spark, data_dir):
    return R.repeat_order_distribution(pet_orders(spark, data_dir))


def regular_customer_orders_job(spark, data_dir):
    return R.regular_customer_orders(pet_orders(spark, data_dir)).select(*pet_orders(spark, data_dir).columns)


def occasional_customer_orders_job(spark, data_dir):
    return R.occasional_customer_orders(pet_orders(spark, data_dir)).select(*pet_orders(spark, data_dir).columns)


def regulars_by_subscription_job(spark, data_dir):
    return R.regulars_by_subscription(R.regular_customer_orders(pet_orders(spark, data_dir)))


def regulars_by_promo_job(spark, data_dir):
    return R.regulars_by_promo(R.regular_customer_orders(pet_orders(spark, data_dir)))


def signup_cohorts_job(spark, data_dir):
    return R.signup_cohorts(pet_orders(spark, data_dir))


def order_frequency_job(spark, data_dir):
    return R.order_frequency(pet_orders(spark, data_dir))


def top_health_issues_job(spark, data_dir):
    return R.top_values(pet_orders(spark, data_dir), "pet_health_issue_list", 10)


# Columns left out of the model input: identifiers and dates.
MODEL_DROP_COLUMNS = [
    "customer_id",
    "pet_id",
    "pet_signup_datetime",
    "order_payment_date",
    "last_customer_support_ticket_date",
]
MODEL_LABEL = "pet_has_active_subscription"


def features_and_label_job(spark, data_dir):
    return P.features_and_label(pet_orders(spark, data_dir), MODEL_LABEL, MODEL_DROP_COLUMNS)


def stratified_split_job(spark, data_dir, seed: int = 42):
    return P.stratified_split(features_and_label_job(spark, data_dir), "label", 0.2, seed)


def subscription_model(orders: DataFrame, output_dir: str, seed: int = 42) -> DataFrame:
    """Learn from four fifths of the orders whether one belongs to an active subscription; score all.

    Stores under ``output_dir`` the fitted ``model``, its ``quality`` on the test rows (accuracy and
    log loss) and the ``influence`` of each feature. Later orders are scored by
    :func:`score_new_orders`. Without training rows every probability is one half.
    """
    ids = ["customer_id", "pet_id"]
    rows = P.features_and_label(orders, MODEL_LABEL, [c for c in MODEL_DROP_COLUMNS if c not in ids])
    rows = stored(P.stratified_split(rows, "label", 0.2, seed), "split")
    features = [c for c in rows.columns if c not in (*ids, "label", "split")]
    train = rows.where("split = 'train'")
    if train.isEmpty():
        scored = rows.withColumn("probability", F.lit(0.5))
    else:
        train_model(train, features, seed=seed).write().overwrite().save(f"{output_dir}/model")
        model = PipelineModel.load(f"{output_dir}/model")
        scored = score_orders(rows, features, model)
        feature_influence(model, orders.sparkSession).write.mode("overwrite").parquet(f"{output_dir}/influence")
    model_quality(scored.where("split = 'test'")).write.mode("overwrite").parquet(f"{output_dir}/quality")
    return scored.select(*ids, "pet_order_number", "label", "split", "probability")


def score_new_orders(orders: DataFrame, output_dir: str) -> DataFrame:
    """``orders`` with the ``probability`` that the model stored under ``output_dir`` gives them."""
    features = [c for c in orders.columns if c not in (*MODEL_DROP_COLUMNS, MODEL_LABEL)]
    return score_orders(orders, features, PipelineModel.load(f"{output_dir}/model"))


def subscription_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscription_model(pet_orders(spark, data_dir), fresh_path(spark, "subscriptions"))


NEXT_BASKET_COLUMNS = ["order_id", "user_id", "eval_set", "product_id", "probability", "rank"]


def next_basket(orders: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Rank for every train and test order the products its customer bought before, the likeliest first.

    The model learns from the train orders. Stores under ``output_dir`` the fitted ``model`` and its
    ``quality`` on the test orders (accuracy and log loss). Later orders are ranked by
    :func:`rank_next_baskets`. Without train orders every probability is one half.
    """
    rows = stored(reorder_candidates(orders, lines), "candidates")
    train = rows.where("eval_set = 'train'")
    if train.isEmpty():
        scored = rows.withColumn("probability", F.lit(0.5))
    else:
        train_reorder_model(train).write().overwrite().save(f"{output_dir}/model")
        scored = score_reorders(rows, PipelineModel.load(f"{output_dir}/model"))
    model_quality(scored.where("eval_set = 'test'"), "bought").write.mode("overwrite").parquet(f"{output_dir}/quality")
    return rank_reorders(scored).select(*NEXT_BASKET_COLUMNS)


def rank_next_baskets(orders: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """The ranking of :func:`next_basket` for other orders, by the model stored under ``output_dir``."""
    scored = score_reorders(reorder_candidates(orders, lines), PipelineModel.load(f"{output_dir}/model"))
    return rank_reorders(scored).select(*NEXT_BASKET_COLUMNS)


def next_basket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, lines = (_t(spark, data_dir, name) for name in ("grocery_orders", "grocery_lines"))
    return next_basket(orders, lines, fresh_path(spark, "next-basket"))


# ---- the same results in DuckDB SQL ------------------------------------------------------

AISLE_SEARCH_SQL = "SELECT aisle_id, aisle FROM grocery_aisles WHERE regexp_matches(aisle, 'dog')"
PRODUCTS_IN_AISLE_SQL = (
    "SELECT product_id, product_name, aisle_id, department_id FROM grocery_products WHERE aisle_id = 40"
)
PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM grocery_products p JOIN grocery_aisles a USING (aisle_id) JOIN grocery_departments d USING (department_id)
"""
ORDER_LINES_SQL = """
SELECT l.order_id, o.user_id, l.product_id, p.product_name, l.add_to_cart_order, l.reordered, l.price, l.quantity
FROM grocery_lines l JOIN grocery_orders o ON o.order_id = l.order_id AND o.eval_set = 'prior'
JOIN grocery_products p ON p.product_id = l.product_id
"""
AISLE_PURCHASES_SQL = """
SELECT l.order_id, o.user_id, l.product_id, p.product_name, l.add_to_cart_order, l.reordered, l.price, l.quantity
FROM grocery_lines l JOIN grocery_orders o ON o.order_id = l.order_id AND o.eval_set = 'train'
JOIN grocery_products p ON p.product_id = l.product_id AND p.aisle_id = 40
"""
TOP_PRODUCTS_SQL = f"""
SELECT product_name, count(*) AS purchases FROM ({AISLE_PURCHASES_SQL}) GROUP BY product_name
ORDER BY purchases DESC, product_name LIMIT 15
"""
TOP_PRODUCT_PURCHASES_SQL = f"""
SELECT * FROM ({AISLE_PURCHASES_SQL}) WHERE product_name IN (SELECT product_name FROM ({TOP_PRODUCTS_SQL}))
"""
CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT user_id, CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS value FROM ({ORDER_LINES_SQL})
GROUP BY user_id
"""
PRODUCT_SALES_SQL = f"""
SELECT product_id, CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS value FROM ({ORDER_LINES_SQL})
GROUP BY product_id
"""
ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, count(*) AS order_count FROM grocery_orders WHERE order_hour_of_day IS NOT NULL
GROUP BY 1
"""
PRODUCTS_BY_DEPARTMENT_SQL = """
SELECT p.department_id, d.department, count(*) AS product_count
FROM grocery_products p JOIN grocery_departments d USING (department_id) GROUP BY ALL
"""
CUSTOMER_SUMMARY_SQL = """
SELECT customer_id, coalesce(sum(total_order_kcal), 0)::DOUBLE AS total_kcal,
       coalesce(sum(wet_trays), 0)::BIGINT AS total_wet_trays,
       coalesce(sum(total_order_kcal * wet_trays), 0)::DOUBLE AS total_order_value,
       count(pet_order_number) AS order_frequency
FROM pet_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
TOP_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_SUMMARY_SQL}) ORDER BY total_order_value DESC, customer_id LIMIT 10"
REGULARS_SQL = "SELECT customer_id FROM pet_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 3"
REPEAT_ORDER_DISTRIBUTION_SQL = """
WITH r AS (SELECT customer_id, count(*) AS n FROM pet_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 3)
SELECT n AS orders, count(*) AS customers, count(*)::DOUBLE / (SELECT count(*) FROM r) AS share FROM r GROUP BY n
"""
REGULAR_CUSTOMER_ORDERS_SQL = f"SELECT * FROM pet_orders WHERE customer_id IN ({REGULARS_SQL})"
OCCASIONAL_CUSTOMER_ORDERS_SQL = (
    f"SELECT * FROM pet_orders WHERE customer_id IS NULL OR customer_id NOT IN ({REGULARS_SQL})"
)
REGULARS_BY_SUBSCRIPTION_SQL = f"""
SELECT pet_has_active_subscription, count(*) AS row_count FROM ({REGULAR_CUSTOMER_ORDERS_SQL})
WHERE pet_has_active_subscription IS NOT NULL GROUP BY 1
"""
REGULARS_BY_PROMO_SQL = f"""
SELECT signup_promo, count(*) AS row_count, count(*) FILTER (WHERE pet_has_active_subscription) AS active_count
FROM ({REGULAR_CUSTOMER_ORDERS_SQL}) WHERE signup_promo IS NOT NULL GROUP BY 1
"""
ORDER_FREQUENCY_SQL = """
SELECT customer_id, pet_id, pet_order_number, order_payment_date,
       CASE WHEN customer_id IS NOT NULL THEN count(pet_order_number) OVER (PARTITION BY customer_id) END
         AS order_frequency
FROM pet_orders
"""
TOP_HEALTH_ISSUES_SQL = """
SELECT pet_health_issue_list, count(*) AS row_count FROM pet_orders WHERE pet_health_issue_list IS NOT NULL
GROUP BY 1 ORDER BY row_count DESC, pet_health_issue_list LIMIT 10
"""
FEATURES_AND_LABEL_SQL = """
SELECT * EXCLUDE (customer_id, pet_id, pet_signup_datetime, order_payment_date, last_customer_support_ticket_date,
                  pet_has_active_subscription),
       pet_has_active_subscription AS label
FROM pet_orders
"""

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM grocery_lines JOIN grocery_orders USING (order_id) WHERE eval_set IN ('prior', 'train')),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
p AS (SELECT product_id, count(*) AS k FROM b GROUP BY ALL),
t AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS k FROM b x JOIN b y USING (order_id) WHERE x.product_id < y.product_id GROUP BY ALL)
SELECT a, b, na.product_name, nb.product_name, t.k, t.k::DOUBLE / n, t.k::DOUBLE / pa.k, t.k::DOUBLE / pb.k,
       (t.k::DOUBLE / n) / ((pa.k::DOUBLE / n) * (pb.k::DOUBLE / n))
FROM t CROSS JOIN n JOIN p pa ON pa.product_id = a JOIN p pb ON pb.product_id = b
LEFT JOIN grocery_products na ON na.product_id = a LEFT JOIN grocery_products nb ON nb.product_id = b
WHERE 100 * t.k >= n
"""

GROCERY_LINE_REPAIR_SQL = """
WITH l AS (
  SELECT *, CASE WHEN order_id NOT IN (SELECT order_id FROM grocery_orders) THEN 'unknown_order'
                 WHEN product_id NOT IN (SELECT product_id FROM grocery_products) THEN 'unknown_product'
                 WHEN price < 0 OR quantity < 1 THEN 'out_of_range' END AS wrong
  FROM (SELECT DISTINCT * FROM grocery_lines)
),
m AS (SELECT product_id, quantile_disc(price, 0.5) AS p, quantile_disc(quantity, 0.5) AS q FROM l WHERE wrong IS NULL GROUP BY ALL),
r AS (
  SELECT l.*, p, q, coalesce(wrong, CASE WHEN coalesce(price, p) IS NULL OR coalesce(quantity, q) IS NULL THEN 'no_value' END) AS reason
  FROM l LEFT JOIN m USING (product_id)
)
SELECT order_id, product_id, add_to_cart_order, reordered, CASE WHEN reason IS NULL THEN coalesce(price, p) ELSE price END,
       CASE WHEN reason IS NULL THEN coalesce(quantity, q) ELSE quantity END,
       reason IS NULL AND (price IS NULL OR quantity IS NULL), reason
FROM r
"""
SIGNUP_COHORTS_SQL = """
WITH p AS (SELECT pet_id, date_trunc('month', min(pet_signup_datetime))::DATE AS cohort FROM pet_orders GROUP BY 1),
n AS (SELECT cohort, count(*) AS pets FROM p GROUP BY 1),
a AS (
  SELECT cohort, date_diff('month', cohort, order_payment_date::DATE)::INT AS month_no, count(DISTINCT pet_id) AS active
  FROM pet_orders JOIN p USING (pet_id) WHERE order_payment_date IS NOT NULL GROUP BY ALL
)
SELECT cohort, month_no, pets, active, active / pets FROM a JOIN n USING (cohort) WHERE month_no >= 0
"""
