"""Banking report jobs over a data folder holding bank_customers, bank_loans and bank_txns.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL`` constants state
the same results in DuckDB SQL over tables registered under their names; the tests compare
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import banking as B
from keelson.session import read_table
from keelson.sources.files import scan_csv_typed, sink_parquet


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table, bound to the declared schema by snake-cased header name."""
    return B.bind_customers(read_table(spark, data_dir, "bank_customers"))


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_loans")


def txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_txns")


def import_statements(spark: SparkSession, csv_path: str, output_dir: str, replace: bool = False) -> DataFrame:
    """Store the bank's headed CSV statements as a typed Parquet table and return it.

    Columns are found by header name, whatever their order, capitals and spaces. An existing
    table is an error unless ``replace`` is set.
    """
    statements = scan_csv_typed(spark, csv_path, B.STATEMENT_SCHEMA)
    sink_parquet(statements, output_dir, "overwrite" if replace else "errorifexists")
    return spark.read.schema(B.STATEMENT_SCHEMA).parquet(output_dir)


def bank_customer_kpis_job(spark, data_dir):
    return B.customer_kpis(customers(spark, data_dir))


def card_holders_job(spark, data_dir):
    return B.card_holders(customers(spark, data_dir))


def exited_customers_job(spark, data_dir):
    return B.exited_customers(customers(spark, data_dir))


def cards_eligible_job(spark, data_dir):
    return B.cards_eligible(customers(spark, data_dir))


def cards_eligible_active_job(spark, data_dir):
    return B.cards_eligible_active(customers(spark, data_dir))


def cards_high_salary_exited_job(spark, data_dir):
    return B.cards_high_salary_exited(customers(spark, data_dir))


def cards_multi_product_job(spark, data_dir):
    return B.cards_multi_product(customers(spark, data_dir))


def customers_by_geography_job(spark, data_dir):
    return B.customers_by(customers(spark, data_dir), "geography")


def customers_by_gender_job(spark, data_dir):
    return B.customers_by(customers(spark, data_dir), "gender")


def avg_age_by_geography_job(spark, data_dir):
    return B.average_by(customers(spark, data_dir), "geography", "age", "avg_age")


def avg_balance_by_geography_job(spark, data_dir):
    return B.average_by(customers(spark, data_dir), "geography", "balance", "avg_balance")


def avg_salary_by_gender_job(spark, data_dir):
    return B.average_by(customers(spark, data_dir), "gender", "estimated_salary", "avg_salary")


def tenure_range_job(spark, data_dir):
    return B.tenure_range(customers(spark, data_dir))


def total_balance_job(spark, data_dir):
    return B.total_balance(customers(spark, data_dir))


def loans_large_job(spark, data_dir):
    return B.loans_large(loans(spark, data_dir))


def loans_high_income_job(spark, data_dir):
    return B.loans_high_income(loans(spark, data_dir))


def loans_returned_low_income_job(spark, data_dir):
    return B.loans_returned_low_income(loans(spark, data_dir))


def loans_returned_single_job(spark, data_dir):
    return B.loans_returned_single(loans(spark, data_dir))


def loans_high_spend_job(spark, data_dir):
    return B.loans_high_spend(loans(spark, data_dir))


def loans_by_category_job(spark, data_dir):
    return B.loans_by_category(loans(spark, data_dir))


def loan_interest_job(spark, data_dir):
    return B.loan_interest(loans(spark, data_dir))


def drop_null_ids_job(spark, data_dir):
    from keelson.operators.profiling import drop_null_ids

    return drop_null_ids(loans(spark, data_dir))


def large_withdrawals_job(spark, data_dir):
    return B.large_withdrawals(txns(spark, data_dir))


def transactions_per_day_job(spark, data_dir):
    return B.transactions_per_day(txns(spark, data_dir))


def account_max_withdrawal_job(spark, data_dir):
    return B.account_extreme(txns(spark, data_dir), "withdrawal_amt", "max", "max_withdrawal")


def account_max_deposit_job(spark, data_dir):
    return B.account_extreme(txns(spark, data_dir), "deposit_amt", "max", "max_deposit")


def account_min_deposit_job(spark, data_dir):
    return B.account_extreme(txns(spark, data_dir), "deposit_amt", "min", "min_deposit")


def account_balance_sum_job(spark, data_dir):
    return B.account_balance_sum(txns(spark, data_dir))


# ---- the same results in DuckDB SQL ------------------------------------------------------

CUSTOMER_KPIS_SQL = """
SELECT 'total_customers' AS metric, count(*)::DOUBLE AS value FROM bank_customers
UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_customers))::DOUBLE
UNION ALL SELECT 'column_count', 13.0
UNION ALL SELECT 'card_holders', count(*) FILTER (WHERE has_credit_card = 1)::DOUBLE FROM bank_customers
UNION ALL SELECT 'exited_customers', count(*) FILTER (WHERE exited = 1)::DOUBLE FROM bank_customers
UNION ALL SELECT 'total_balance', sum(balance)::DOUBLE FROM bank_customers
UNION ALL SELECT 'min_tenure', min(tenure)::DOUBLE FROM bank_customers
UNION ALL SELECT 'max_tenure', max(tenure)::DOUBLE FROM bank_customers
"""

CARD_HOLDERS_SQL = "SELECT count(*) FILTER (WHERE has_credit_card = 1) AS card_holders FROM bank_customers"
EXITED_CUSTOMERS_SQL = "SELECT count(*) FILTER (WHERE exited = 1) AS exited_customers FROM bank_customers"
CARDS_ELIGIBLE_SQL = (
    "SELECT count(*) FILTER (WHERE age >= 18 AND estimated_salary > 30000) AS eligible_customers FROM bank_customers"
)
CARDS_ELIGIBLE_ACTIVE_SQL = (
    "SELECT count(*) FILTER (WHERE age >= 18 AND estimated_salary > 30000 AND is_active_member = 1)"
    " AS eligible_active_customers FROM bank_customers"
)
CARDS_HIGH_SALARY_EXITED_SQL = (
    "SELECT count(*) FILTER (WHERE estimated_salary > 100000 AND exited = 1) AS high_salary_exited FROM bank_customers"
)
CARDS_MULTI_PRODUCT_SQL = (
    "SELECT count(*) FILTER (WHERE estimated_salary < 100000 AND num_of_products > 1)"
    " AS multi_product_customers FROM bank_customers"
)
CUSTOMERS_BY_GEOGRAPHY_SQL = "SELECT geography, count(*) AS num_customers FROM bank_customers GROUP BY geography"
CUSTOMERS_BY_GENDER_SQL = "SELECT gender, count(*) AS num_customers FROM bank_customers GROUP BY gender"
AVG_AGE_BY_GEOGRAPHY_SQL = "SELECT geography, avg(age)::DOUBLE AS avg_age FROM bank_customers GROUP BY geography"
AVG_BALANCE_BY_GEOGRAPHY_SQL = (
    "SELECT geography, avg(balance)::DOUBLE AS avg_balance FROM bank_customers GROUP BY geography"
)
AVG_SALARY_BY_GENDER_SQL = (
    "SELECT gender, avg(estimated_salary)::DOUBLE AS avg_salary FROM bank_customers GROUP BY gender"
)
TENURE_RANGE_SQL = "SELECT min(tenure) AS min_tenure, max(tenure) AS max_tenure FROM bank_customers"
TOTAL_BALANCE_SQL = "SELECT sum(balance)::DOUBLE AS total_balance FROM bank_customers"
LOANS_LARGE_SQL = "SELECT count(*) FILTER (WHERE loan_amount > 100000) AS large_loans FROM bank_loans"
LOANS_HIGH_INCOME_SQL = "SELECT count(*) FILTER (WHERE income > 60000) AS high_income_loans FROM bank_loans"
LOANS_RETURNED_LOW_INCOME_SQL = (
    "SELECT count(*) FILTER (WHERE returned_cheque >= 2 AND income < 50000) AS returned_low_income FROM bank_loans"
)
LOANS_RETURNED_SINGLE_SQL = (
    "SELECT count(*) FILTER (WHERE returned_cheque >= 2 AND marital_status = 'SINGLE') AS returned_single"
    " FROM bank_loans"
)
LOANS_HIGH_SPEND_SQL = "SELECT count(*) FILTER (WHERE expenditure > 50000) AS high_spend_loans FROM bank_loans"
LOANS_BY_CATEGORY_SQL = "SELECT loan_category, count(*) AS loan_count FROM bank_loans GROUP BY loan_category"
LOAN_INTEREST_SQL = """
SELECT loan_id, customer_id, loan_amount, interest_rate, term,
       CAST(loan_amount * interest_rate * term * 0.01 AS DECIMAL(38,6)) AS interest
FROM bank_loans
"""
DROP_NULL_IDS_SQL = "SELECT * FROM bank_loans WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL"
LARGE_WITHDRAWALS_SQL = (
    "SELECT txn_seq, account_no, withdrawal_amt FROM bank_txns WHERE withdrawal_amt > 100000"
)
TRANSACTIONS_PER_DAY_SQL = """
SELECT CASE WHEN regexp_full_match(value_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN try_strptime(value_date, '%d-%m-%Y')::DATE END AS value_date,
       count(*) AS transaction_count
FROM bank_txns GROUP BY 1
"""
ACCOUNT_MAX_WITHDRAWAL_SQL = (
    "SELECT account_no, max(withdrawal_amt) AS max_withdrawal FROM bank_txns GROUP BY account_no"
)
ACCOUNT_MAX_DEPOSIT_SQL = "SELECT account_no, max(deposit_amt) AS max_deposit FROM bank_txns GROUP BY account_no"
ACCOUNT_MIN_DEPOSIT_SQL = "SELECT account_no, min(deposit_amt) AS min_deposit FROM bank_txns GROUP BY account_no"
ACCOUNT_BALANCE_SUM_SQL = (
    "SELECT account_no, sum(balance_amt)::DECIMAL(28,2) AS balance_sum FROM bank_txns GROUP BY account_no"
)
