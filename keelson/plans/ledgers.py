"""Ledger replay jobs over bank_txns: account rules and card rules."""

from __future__ import annotations

from keelson.operators import ledger as L
from keelson.session import read_table

# Credit limit of every card in the card job.
CARD_CREDIT_LIMIT = "5000.00"


def account_ledger_job(spark, data_dir):
    return L.account_ledger(read_table(spark, data_dir, "bank_txns"))


def card_ledger_job(spark, data_dir):
    return L.card_ledger(read_table(spark, data_dir, "bank_txns"), CARD_CREDIT_LIMIT)


# The replays stated as recursive queries in DuckDB, a different method from the
# partitioned scan in Spark.
_OPS_SQL = """
SELECT account_no, txn_seq,
       CASE WHEN withdrawal_amt IS NOT NULL AND deposit_amt IS NULL THEN '{debit}'
            WHEN deposit_amt IS NOT NULL AND withdrawal_amt IS NULL THEN '{credit}' ELSE 'invalid' END AS op,
       CASE WHEN withdrawal_amt IS NOT NULL AND deposit_amt IS NULL THEN withdrawal_amt
            WHEN deposit_amt IS NOT NULL AND withdrawal_amt IS NULL THEN deposit_amt END AS amount,
       row_number() OVER (PARTITION BY account_no ORDER BY txn_seq) AS rn
FROM bank_txns
"""

ACCOUNT_LEDGER_SQL = f"""
WITH RECURSIVE ops AS ({_OPS_SQL.format(debit='withdraw', credit='deposit')}),
r AS (
  SELECT account_no, rn, txn_seq, op, amount,
         CASE WHEN op = 'deposit' AND amount >= 0 THEN true WHEN op = 'withdraw' AND amount <= 0 THEN true
              ELSE false END AS accepted,
         CASE WHEN op = 'invalid' THEN 'no_amount' WHEN op = 'deposit' AND amount < 0 THEN 'negative_deposit'
              WHEN op = 'withdraw' AND amount > 0 THEN 'insufficient_funds' END AS reason,
         CAST(CASE WHEN op = 'deposit' AND amount >= 0 THEN amount WHEN op = 'withdraw' AND amount <= 0 THEN -amount
              ELSE 0 END AS DECIMAL(38,2)) AS balance_after
  FROM ops WHERE rn = 1
  UNION ALL
  SELECT o.account_no, o.rn, o.txn_seq, o.op, o.amount,
         CASE WHEN o.op = 'deposit' AND o.amount >= 0 THEN true
              WHEN o.op = 'withdraw' AND o.amount <= r.balance_after THEN true ELSE false END,
         CASE WHEN o.op = 'invalid' THEN 'no_amount' WHEN o.op = 'deposit' AND o.amount < 0 THEN 'negative_deposit'
              WHEN o.op = 'withdraw' AND o.amount > r.balance_after THEN 'insufficient_funds' END,
         CAST(CASE WHEN o.op = 'deposit' AND o.amount >= 0 THEN r.balance_after + o.amount
              WHEN o.op = 'withdraw' AND o.amount <= r.balance_after THEN r.balance_after - o.amount
              ELSE r.balance_after END AS DECIMAL(38,2))
  FROM r JOIN ops o ON o.account_no = r.account_no AND o.rn = r.rn + 1
)
SELECT account_no, txn_seq, op, amount, accepted, reason, balance_after FROM r
"""

CARD_LEDGER_SQL = f"""
WITH RECURSIVE ops AS ({_OPS_SQL.format(debit='charge', credit='payment')}),
r AS (
  SELECT account_no, rn, txn_seq, op, amount,
         CASE WHEN op = 'charge' AND amount <= 5000 THEN true WHEN op = 'payment' THEN true ELSE false END AS accepted,
         CASE WHEN op = 'invalid' THEN 'no_amount' WHEN op = 'charge' AND amount > 5000 THEN 'over_limit' END AS reason,
         CAST(CASE WHEN op = 'charge' AND amount <= 5000 THEN amount WHEN op = 'payment' THEN -amount ELSE 0 END
              AS DECIMAL(38,2)) AS balance_after
  FROM ops WHERE rn = 1
  UNION ALL
  SELECT o.account_no, o.rn, o.txn_seq, o.op, o.amount,
         CASE WHEN o.op = 'charge' AND r.balance_after + o.amount <= 5000 THEN true WHEN o.op = 'payment' THEN true
              ELSE false END,
         CASE WHEN o.op = 'invalid' THEN 'no_amount' WHEN o.op = 'charge' AND r.balance_after + o.amount > 5000
              THEN 'over_limit' END,
         CAST(CASE WHEN o.op = 'charge' AND r.balance_after + o.amount <= 5000 THEN r.balance_after + o.amount
              WHEN o.op = 'payment' THEN r.balance_after - o.amount ELSE r.balance_after END AS DECIMAL(38,2))
  FROM r JOIN ops o ON o.account_no = r.account_no AND o.rn = r.rn + 1
)
SELECT account_no, txn_seq, op, amount, accepted, reason, balance_after FROM r
"""
