"""Banking reports over customers, loan applications and account statements.

Every report is one aggregate over its table, so each runs as a single scan with map-side
partial aggregation; grouped reports shuffle only one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import bind_schema, count_where
from keelson.functions.dates import parse_day_month_year

# Declared customer schema, bound by header name (snake case) rather than by position.
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("geography", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("num_of_products", T.IntegerType()),
        T.StructField("has_credit_card", T.IntegerType()),
        T.StructField("is_active_member", T.IntegerType()),
        T.StructField("estimated_salary", T.DoubleType()),
        T.StructField("exited", T.IntegerType()),
    ]
)

LOAN_SCHEMA = T.StructType(
    [
        T.StructField("loan_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("loan_category", T.StringType()),
        T.StructField("loan_amount", T.DecimalType(18, 2)),
        T.StructField("income", T.DecimalType(18, 2)),
        T.StructField("returned_cheque", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("expenditure", T.DecimalType(18, 2)),
        T.StructField("interest_rate", T.DecimalType(7, 4)),
        T.StructField("term", T.IntegerType()),
    ]
)

#: Lines of an account statement.
STATEMENT_SCHEMA = T.StructType(
    [
        T.StructField("txn_seq", T.LongType()),
        T.StructField("account_no", T.StringType()),
        T.StructField("txn_date", T.DateType()),
        T.StructField("transaction_details", T.StringType()),
        T.StructField("chq_no", T.StringType()),
        T.StructField("value_date", T.StringType()),
        T.StructField("withdrawal_amt", T.DecimalType(18, 2)),
        T.StructField("deposit_amt", T.DecimalType(18, 2)),
        T.StructField("balance_amt", T.DecimalType(18, 2)),
    ]
)


def bind_customers(df: DataFrame) -> DataFrame:
    """Customers with the declared schema, columns matched by snake-cased header name."""
    return bind_schema(df, CUSTOMER_SCHEMA)


# ---- customers -------------------------------------------------------------------------


def card_holders(customers: DataFrame) -> DataFrame:
    return customers.agg(count_where(F.col("has_credit_card") == 1, "card_holders"))


def exited_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(count_where(F.col("exited") == 1, "exited_customers"))


def cards_eligible(customers: DataFrame, min_age: int = 18, min_salary: float = 30000) -> DataFrame:
    cond = (F.col("age") >= min_age) & (F.col("estimated_salary") > min_salary)
    return customers.agg(count_where(cond, "eligible_customers"))


def cards_eligible_active(customers: DataFrame, min_age: int = 18, min_salary: float = 30000) -> DataFrame:
    cond = (F.col("age") >= min_age) & (F.col("estimated_salary") > min_salary) & (F.col("is_active_member") == 1)
    return customers.agg(count_where(cond, "eligible_active_customers"))


def cards_high_salary_exited(customers: DataFrame, min_salary: float = 100000) -> DataFrame:
    cond = (F.col("estimated_salary") > min_salary) & (F.col("exited") == 1)
    return customers.agg(count_where(cond, "high_salary_exited"))


def cards_multi_product(customers: DataFrame, max_salary: float = 100000, min_products: int = 1) -> DataFrame:
    cond = (F.col("estimated_salary") < max_salary) & (F.col("num_of_products") > min_products)
    return customers.agg(count_where(cond, "multi_product_customers"))


def customers_by(customers: DataFrame, key: str) -> DataFrame:
    """Customers per value of ``key`` exactly as stored; NULL is a group of its own."""
    return customers.groupBy(key).agg(F.count(F.lit(1)).alias("num_customers"))


def average_by(customers: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Mean of non-NULL ``value`` per ``key``; NULL when the group has no value."""
    return customers.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(name))


def tenure_range(customers: DataFrame) -> DataFrame:
    return customers.agg(F.min("tenure").alias("min_tenure"), F.max("tenure").alias("max_tenure"))


def total_balance(customers: DataFrame) -> DataFrame:
    return customers.agg(F.sum(F.col("balance").cast("double")).alias("total_balance"))


def customer_kpis(customers: DataFrame) -> DataFrame:
    """Headline figures of the customer table, one row per metric with a double value.

    One aggregate computes the counting figures; distinct rows need a second aggregate over
    whole rows, which combines exact copies map-side before the shuffle.
    """
    figures = customers.agg(
        F.count(F.lit(1)).cast("double").alias("total_customers"),
        F.lit(float(len(customers.columns))).alias("column_count"),
        count_where(F.col("has_credit_card") == 1, "card_holders").cast("double").alias("card_holders"),
        count_where(F.col("exited") == 1, "exited_customers").cast("double").alias("exited_customers"),
        F.sum(F.col("balance").cast("double")).alias("total_balance"),
        F.min("tenure").cast("double").alias("min_tenure"),
        F.max("tenure").cast("double").alias("max_tenure"),
    )
    long_figures = figures.unpivot([], figures.columns, "metric", "value")
    distinct = customers.distinct().agg(F.count(F.lit(1)).cast("double").alias("value"))
    distinct = distinct.select(F.lit("distinct_rows").alias("metric"), "value")
    return long_figures.unionByName(distinct)


# ---- loans -----------------------------------------------------------------------------


def loans_large(loans: DataFrame, threshold: float = 100000) -> DataFrame:
    return loans.agg(count_where(F.col("loan_amount") > threshold, "large_loans"))


def loans_high_income(loans: DataFrame, threshold: float = 60000) -> DataFrame:
    return loans.agg(count_where(F.col("income") > threshold, "high_income_loans"))


def loans_returned_low_income(loans: DataFrame, min_returned: int = 2, max_income: float = 50000) -> DataFrame:
    cond = (F.col("returned_cheque") >= min_returned) & (F.col("income") < max_income)
    return loans.agg(count_where(cond, "returned_low_income"))


def loans_returned_single(loans: DataFrame, min_returned: int = 2, status: str = "SINGLE") -> DataFrame:
    """Case-sensitive: 'Single' is not 'SINGLE'."""
    cond = (F.col("returned_cheque") >= min_returned) & (F.col("marital_status") == status)
    return loans.agg(count_where(cond, "returned_single"))


def loans_high_spend(loans: DataFrame, threshold: float = 50000) -> DataFrame:
    return loans.agg(count_where(F.col("expenditure") > threshold, "high_spend_loans"))


def loans_by_category(loans: DataFrame) -> DataFrame:
    return loans.groupBy("loan_category").agg(F.count(F.lit(1)).alias("loan_count"))


def loan_interest(
    loans: DataFrame, amount: str = "loan_amount", rate: str = "interest_rate", term: str = "term"
) -> DataFrame:
    """Simple interest, amount x percent rate x years / 100, in exact decimal arithmetic."""
    from keelson.functions.money import simple_interest

    return loans.select(
        "loan_id",
        "customer_id",
        F.col(amount).alias("loan_amount"),
        F.col(rate).alias("interest_rate"),
        F.col(term).alias("term"),
        simple_interest(F.col(amount), F.col(rate), F.col(term)).alias("interest"),
    )


# ---- account statements ----------------------------------------------------------------


def large_withdrawals(txns: DataFrame, threshold: float = 100000) -> DataFrame:
    return txns.where(F.col("withdrawal_amt") > threshold).select("txn_seq", "account_no", "withdrawal_amt")


def transactions_per_day(txns: DataFrame) -> DataFrame:
    """Transactions per value date parsed from 'dd-MM-yyyy'; unparseable dates form a NULL group."""
    return (
        txns.select(parse_day_month_year(F.col("value_date")).alias("value_date"))
        .groupBy("value_date")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )


def account_extreme(txns: DataFrame, value: str, how: str, name: str) -> DataFrame:
    """Per-account max or min of a money column, NULL for an account with no value."""
    fn = {"max": F.max, "min": F.min}[how]
    return txns.groupBy("account_no").agg(fn(value).alias(name))


def account_balance_sum(txns: DataFrame) -> DataFrame:
    """Sum of the reported balance column per account (not a closing balance)."""
    return txns.groupBy("account_no").agg(F.sum("balance_amt").alias("balance_sum"))
