"""Grocery and pet-food order operators.

Joins with dimension tables (aisles, departments, products) leave the choice of a
broadcast to Spark, which knows their sizes when the query runs.
Order lines are the large side; popular products are handled by map-side partial
aggregation and adaptive skew-join splitting rather than by a single hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.joins import join_groups, join_stored
from keelson.operators.medians import group_medians
from keelson.session import stored

LINE_COLUMNS = [
    "order_id",
    "user_id",
    "product_id",
    "product_name",
    "add_to_cart_order",
    "reordered",
    "price",
    "quantity",
]


def aisle_search(aisles: DataFrame, pattern: str = "dog") -> DataFrame:
    """Aisles whose name matches a case-sensitive regular expression anywhere."""
    return aisles.where(F.col("aisle").rlike(pattern)).select("aisle_id", "aisle")


def products_in_aisle(products: DataFrame, aisle_id: int = 40) -> DataFrame:
    return products.where(F.col("aisle_id") == aisle_id).select("product_id", "product_name", "aisle_id", "department_id")


def product_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with aisle and department names; unknown or NULL ids drop out."""
    out = products.join(aisles.select("aisle_id", "aisle"), "aisle_id")
    out = out.join(departments.select("department_id", "department"), "department_id")
    return out.select("product_id", "product_name", "aisle_id", "aisle", "department_id", "department")


def order_lines_of(orders: DataFrame, lines: DataFrame, products: DataFrame, eval_set: str) -> DataFrame:
    """Lines of orders in one eval set, with the order's user and the product's name.

    Products are joined first, so where they are few only their lines meet the orders;
    orders are filtered to the eval set before. Repeated line rows stay repeated.
    """
    picked = orders.where(F.col("eval_set") == eval_set).select("order_id", "user_id")
    joined = lines.join(products.select("product_id", "product_name"), "product_id").join(picked, "order_id")
    return joined.select(*LINE_COLUMNS)


def aisle_purchases(
    orders: DataFrame, lines: DataFrame, products: DataFrame, aisle_id: int = 40, eval_set: str = "train"
) -> DataFrame:
    """Lines of one eval set restricted to the products of one aisle."""
    aisle_products = products.where(F.col("aisle_id") == aisle_id)
    return order_lines_of(orders, lines, aisle_products, eval_set)


def top_names(purchases: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent product names; ties by name ascending."""
    counts = purchases.groupBy("product_name").agg(F.count(F.lit(1)).alias("purchases"))
    return counts.orderBy(F.col("purchases").desc(), F.col("product_name").asc()).limit(n)


def top_product_purchases(purchases: DataFrame, n: int = 15) -> DataFrame:
    """Purchases whose product name is among the top ``n`` names (at most ``n`` rows, broadcast)."""
    top = top_names(purchases, n).select("product_name")
    return purchases.join(F.broadcast(top), "product_name", "left_semi").select(*LINE_COLUMNS)


def value_per(lines: DataFrame, key: str) -> DataFrame:
    """Exact sum of price x quantity per key; rows with a NULL factor add nothing, empty sums are 0."""
    if "price" not in lines.columns or "quantity" not in lines.columns:
        raise ValueError("order value needs price and quantity columns")
    value = F.sum(F.col("price") * F.col("quantity"))
    return lines.groupBy(key).agg(F.coalesce(value, F.lit(0)).cast("decimal(31,2)").alias("value"))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    return (
        orders.where(F.col("order_hour_of_day").isNotNull())
        .groupBy("order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def products_by_department(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Products counted per department id (aggregated first), then named."""
    counts = (
        products.where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    return counts.join(departments.select("department_id", "department"), "department_id").select(
        "department_id", "department", "product_count"
    )


# ---- pet-food orders -------------------------------------------------------------------


def customer_summary(orders: DataFrame) -> DataFrame:
    """Per customer: calories, wet trays, order value (kcal x trays) and order frequency."""
    kcal = F.col("total_order_kcal")
    trays = F.col("wet_trays")
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum(kcal), F.lit(0.0)).cast("double").alias("total_kcal"),
            F.coalesce(F.sum(trays), F.lit(0)).cast("bigint").alias("total_wet_trays"),
            F.coalesce(F.sum(kcal * trays), F.lit(0.0)).cast("double").alias("total_order_value"),
            F.count("pet_order_number").alias("order_frequency"),
        )
    )


def top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the greatest order value; ties by customer_id."""
    return customer_summary(orders).orderBy(F.col("total_order_value").desc(), F.col("customer_id").asc()).limit(n)


def regular_customers(orders: DataFrame, min_rows: int = 3) -> DataFrame:
    """Customer ids with at least ``min_rows`` order rows (repeats counting)."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_rows)
    )


def regular_customer_orders(orders: DataFrame, min_rows: int = 3) -> DataFrame:
    """Every order row of a regular customer (semi join)."""
    regulars = regular_customers(orders, min_rows).select("customer_id")
    return orders.join(regulars, "customer_id", "left_semi")


def occasional_customer_orders(orders: DataFrame, min_rows: int = 3) -> DataFrame:
    """Every other order row, NULL customer ids included (anti join); with the semi join
    this partitions the input."""
    regulars = regular_customers(orders, min_rows).select("customer_id")
    return orders.join(regulars, "customer_id", "left_anti")


def repeat_order_distribution(orders: DataFrame, min_rows: int = 3) -> DataFrame:
    """Among regular customers, how many have each row count, and their share."""
    dist = regular_customers(orders, min_rows).groupBy("orders").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    # The distribution has one row per distinct order count, a small table.
    return dist.select(
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        (F.col("customers") / total).cast("double").alias("share"),
    )


def regulars_by_subscription(regular_orders: DataFrame) -> DataFrame:
    return (
        regular_orders.where(F.col("pet_has_active_subscription").isNotNull())
        .groupBy("pet_has_active_subscription")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def regulars_by_promo(regular_orders: DataFrame) -> DataFrame:
    return (
        regular_orders.where(F.col("signup_promo").isNotNull())
        .groupBy("signup_promo")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("pet_has_active_subscription")).cast("bigint").alias("active_count"),
        )
    )


def order_frequency(orders: DataFrame) -> DataFrame:
    """Each row with its customer's count of non-NULL order numbers; NULL customers get NULL.

    The count is aggregated per customer, stored and joined back, so the rows of a customer
    with very many are spread over several tasks instead of buffered in one window.
    """
    counts = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("pet_order_number").alias("order_frequency"))
    )
    rows = orders.select("customer_id", "pet_id", "pet_order_number", "order_payment_date")
    return join_groups(rows, counts, ["customer_id"], "left")


def top_values(df: DataFrame, column: str, n: int = 10, name: str = "row_count") -> DataFrame:
    """The ``n`` most frequent non-NULL values of a column, taken whole; ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(column).asc()).limit(n)


def repair_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with missing prices and quantities filled, and a ``reason`` where that can't be.

    Exact repeats count once. A NULL price or quantity becomes the median of those given for the same
    product (of two middle values the smaller). Lines of unknown orders or products, or with a price
    below 0 or a quantity below 1, keep their values and don't count in medians.
    """
    known = {"order_id": orders.select("order_id", F.lit(True).alias("has_order_id"))}
    known["product_id"] = products.select("product_id", F.lit(True).alias("has_product_id"))
    rows = lines.distinct()
    for key, table in known.items():
        rows = join_stored(rows, table, [key], "left")
    wrong = (
        F.when(F.col("has_order_id").isNull(), "unknown_order")
        .when(F.col("has_product_id").isNull(), "unknown_product")
        .when((F.col("price") < 0) | (F.col("quantity") < 1), "out_of_range")
    )
    rows = stored(rows.withColumn("wrong", wrong), "checked-lines")
    given = {}
    for column in ("price", "quantity"):
        usual = group_medians(rows.where("wrong IS NULL"), ["product_id"], column)
        rows = join_groups(rows, usual.select("product_id", F.col("low").alias(f"usual_{column}")), ["product_id"], "left")
        given[column] = F.coalesce(column, f"usual_{column}")
    no_value = given["price"].isNull() | given["quantity"].isNull()
    rows = rows.withColumn("reason", F.coalesce("wrong", F.when(no_value, "no_value")))
    kept = F.col("reason").isNull()
    filled = kept & (F.col("price").isNull() | F.col("quantity").isNull())
    values = [F.when(kept, given[c]).otherwise(F.col(c)).alias(c) if c in given else F.col(c) for c in lines.columns]
    return rows.select(*values, filled.alias("filled"), "reason")


def signup_cohorts(orders: DataFrame) -> DataFrame:
    """The share of each month's newly signed-up pets that get orders in later months.

    A pet belongs to the month of its first sign-up and is active in each month that holds one of its
    payments. ``month_no`` counts months from sign-up; activity before it is left out.
    """

    def month(time: str) -> Column:
        return F.year(time) * 12 + F.month(time)

    pets = orders.dropna(subset=["pet_id"]).groupBy("pet_id").agg(
        F.min("pet_signup_datetime").alias("signup"), F.collect_set(month("order_payment_date")).alias("months")
    )
    # Number -1 stands for the pet itself, so one grouping counts all pets and the active ones.
    numbers = F.filter(F.transform("months", lambda m: m - month("signup")), lambda n: n >= 0)
    pets = pets.where(F.col("signup").isNotNull()).select(
        F.trunc("signup", "month").alias("cohort"), F.explode(F.array_append(numbers, F.lit(-1))).alias("month_no")
    )
    counts = pets.groupBy("cohort", "month_no").agg(F.count("*").alias("active_pets"))
    everyone = F.max(F.when(F.col("month_no") == -1, F.col("active_pets"))).over(Window.partitionBy("cohort"))
    shares = counts.withColumn("cohort_pets", everyone).where("month_no >= 0")
    return shares.select("cohort", "month_no", "cohort_pets", "active_pets", (F.col("active_pets") / F.col("cohort_pets")).alias("retention"))
