"""Profiling and cleaning jobs over the tables of a data folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import profiling as P
from keelson.session import fresh_path, read_table
from keelson.sources.files import sink_csv

# Tables profiled by the whole-folder jobs.
PROFILED_TABLES = [
    "market_events",
    "landed_lines",
    "bank_customers",
    "bank_loans",
    "bank_txns",
    "pet_orders",
    "grocery_orders",
    "grocery_lines",
    "grocery_products",
    "grocery_aisles",
    "grocery_departments",
    "qa_posts",
]

# Datasets cleaned by the cleaning job, in report order.
CLEANED_DATASETS = [
    "pet_orders",
    "grocery_orders",
    "grocery_lines",
    "grocery_products",
    "grocery_aisles",
    "grocery_departments",
    "bank_customers",
]

PET_VALUE_COLUMNS = ["pet_food_tier", "pet_allergen_list", "pet_fav_flavour_list", "signup_promo"]
PET_HISTOGRAM_COLUMNS = ["total_order_kcal", "kibble_kcal", "wet_trays"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shape_job(spark: SparkSession, data_dir: str, tables=PROFILED_TABLES) -> DataFrame:
    return _union([P.table_shape(read_table(spark, data_dir, t), t) for t in tables])


def distinct_row_count_job(spark: SparkSession, data_dir: str, tables=PROFILED_TABLES) -> DataFrame:
    return _union([P.distinct_row_count(read_table(spark, data_dir, t), t) for t in tables])


def _pets(spark, data_dir):
    return read_table(spark, data_dir, "pet_orders")


def null_profile_job(spark, data_dir):
    return P.null_profile(_pets(spark, data_dir))


def column_cardinality_job(spark, data_dir):
    return P.column_cardinality(_pets(spark, data_dir))


def describe_numeric_job(spark, data_dir):
    return P.describe_numeric(_pets(spark, data_dir))


def describe_numeric_approx_job(spark, data_dir):
    return P.describe_numeric_approx(_pets(spark, data_dir))


def value_counts_job(spark, data_dir):
    return P.value_counts(_pets(spark, data_dir), PET_VALUE_COLUMNS)


def histogram_job(spark, data_dir):
    return P.histogram(_pets(spark, data_dir), PET_HISTOGRAM_COLUMNS, 30)


def correlation_matrix_job(spark, data_dir):
    return P.correlation_matrix(_pets(spark, data_dir))


def select_by_type_job(spark, data_dir, kind: str = "numeric"):
    return P.select_by_type(_pets(spark, data_dir), kind)


def preview_rows_job(spark, data_dir, n: int = 5):
    return P.preview_rows(read_table(spark, data_dir, "bank_customers"), "customer_id", n)


def quality_report_job(spark, data_dir):
    return P.quality_report(read_table(spark, data_dir, "bank_customers"))


def clean_datasets(spark: SparkSession, data_dir: str, output_dir: str, datasets=CLEANED_DATASETS) -> DataFrame:
    """Drop incomplete and duplicate rows of each dataset, write ``cleaned_<name>`` as headed
    CSV under ``output_dir`` and report sizes before and after.

    Rows are grouped by all columns once: the grouped rows are the distinct rows, and their
    copy counts add up to the input size. The sizes are observed on that grouped data while
    the complete ones are written, so each dataset is scanned and shuffled once. Incomplete
    rows are only counted and travel as one group. A dataset that is missing or fails is
    reported as 'failed' and the others continue.
    """
    from pyspark.sql import Observation

    report = []
    for name in datasets:
        try:
            df = read_table(spark, data_dir, name)
            complete = None
            for c in df.columns:
                cond = F.col(f"`{c}`").isNotNull()
                complete = cond if complete is None else complete & cond
            sizes = Observation(f"clean_{name}")
            copies = P.row_copies(P.blank_incomplete_rows(df), "_n").observe(
                sizes,
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("before"),
                F.count_if(complete).cast("bigint").alias("after"),
            )
            cleaned = copies.where(complete).drop("_n")
            sink_csv(cleaned, f"{output_dir}/cleaned_{name}")
            seen = sizes.get
            report.append((name, seen["before"], len(df.columns), seen["after"], len(df.columns), "ok"))
        except Exception:
            report.append((name, None, None, None, None, "failed"))
    schema = "dataset string, rows_before bigint, columns_before int, rows_after bigint, columns_after int, status string"
    return spark.createDataFrame(report, schema)


def clean_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_datasets(spark, data_dir, fresh_path(spark, "cleaned"))


# ---- the same results in DuckDB SQL ------------------------------------------------------

VALUE_COUNTS_SQL = """
SELECT column_name, value, count(*) AS n FROM (
  UNPIVOT (SELECT pet_food_tier, pet_allergen_list, pet_fav_flavour_list, signup_promo FROM pet_orders)
  ON pet_food_tier, pet_allergen_list, pet_fav_flavour_list, signup_promo INTO NAME column_name VALUE value
) WHERE value IS NOT NULL GROUP BY ALL
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM bank_customers ORDER BY customer_id NULLS FIRST, surname NULLS FIRST, credit_score NULLS FIRST,
  geography NULLS FIRST, gender NULLS FIRST, age NULLS FIRST, tenure NULLS FIRST, balance NULLS FIRST,
  num_of_products NULLS FIRST, has_credit_card NULLS FIRST, is_active_member NULLS FIRST,
  estimated_salary NULLS FIRST, exited NULLS FIRST LIMIT 5
"""

QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS total, (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers)) AS d
           FROM bank_customers)
SELECT column_name, null_count, t.total AS total_rows, t.total - t.d AS duplicate_rows
FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                  count(*) FILTER (WHERE surname IS NULL) AS surname,
                  count(*) FILTER (WHERE credit_score IS NULL) AS credit_score,
                  count(*) FILTER (WHERE geography IS NULL) AS geography,
                  count(*) FILTER (WHERE gender IS NULL) AS gender,
                  count(*) FILTER (WHERE age IS NULL) AS age,
                  count(*) FILTER (WHERE tenure IS NULL) AS tenure,
                  count(*) FILTER (WHERE balance IS NULL) AS balance,
                  count(*) FILTER (WHERE num_of_products IS NULL) AS num_of_products,
                  count(*) FILTER (WHERE has_credit_card IS NULL) AS has_credit_card,
                  count(*) FILTER (WHERE is_active_member IS NULL) AS is_active_member,
                  count(*) FILTER (WHERE estimated_salary IS NULL) AS estimated_salary,
                  count(*) FILTER (WHERE exited IS NULL) AS exited
           FROM bank_customers)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
), t
"""

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER AS column_count FROM {t}"
    for t in PROFILED_TABLES
)

DISTINCT_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
    for t in PROFILED_TABLES
)
