"""Account ledger over a stream of statement lines, with each account's balance kept in
streaming state between micro-batches and across restarts.

Per account the state is (balance in cents, last applied txn_seq). Within a micro-batch an
account's operations are applied in txn_seq order; an operation whose txn_seq is not above
the last applied one arrived late and is rejected ('late') without changing anything. A
group holds one account's operations of one micro-batch, which the trigger size bounds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from keelson.operators.banking import STATEMENT_SCHEMA
from keelson.operators.ledger import ACCOUNT_RULE, OUTPUT_SCHEMA, _apply, classify_operations
from keelson.session import fresh_path
from keelson.sources.files import scan_table
from keelson.streaming.common import drain, stream_table

STATE_SCHEMA = "balance_cents long, last_seq long"

# The state function runs in Python workers; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _apply_with_state(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    (account,) = key
    if state.exists:
        balance, last_seq = state.get
    else:
        balance, last_seq = 0, None
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("txn_seq", kind="stable")
    accepted, reasons, balances = [], [], []
    for seq, op, amount in zip(pdf["txn_seq"].tolist(), pdf["op"].tolist(), pdf["amount_cents"].tolist()):
        if last_seq is not None and seq <= last_seq:
            accepted.append(False)
            reasons.append("late")
        else:
            ok, why, balance = _apply(ACCOUNT_RULE, op, int(amount), balance)
            last_seq = seq
            accepted.append(ok)
            reasons.append(why)
        balances.append(balance)
    state.update((int(balance), None if last_seq is None else int(last_seq)))
    yield pd.DataFrame(
        {
            "account_no": [account] * len(pdf),
            "txn_seq": pdf["txn_seq"].to_numpy(),
            "op": pdf["op"].to_numpy(),
            "amount_cents": pdf["amount_cents"].to_numpy(),
            "amount_null": pdf["amount_null"].to_numpy(),
            "accepted": accepted,
            "reason": reasons,
            "balance_cents": balances,
        }
    )


def ledger_stream(ops: DataFrame) -> DataFrame:
    """Stateful per-account replay of a stream of classified operations."""
    return ops.groupBy("account_no").applyInPandasWithState(
        _apply_with_state, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def final_balances(op_rows: DataFrame) -> DataFrame:
    """Per account: final balance, last applied txn_seq and accepted / rejected counts."""
    applied = F.col("reason").isNull() | (F.col("reason") != "late")
    last = F.max(F.when(applied, F.struct(F.col("txn_seq"), F.col("balance_cents"))))
    return op_rows.groupBy("account_no").agg(
        last["txn_seq"].alias("last_seq"),
        (last["balance_cents"].cast("decimal(38,0)") * F.lit(0.01).cast("decimal(2,2)")).cast("decimal(38,2)").alias("balance"),
        F.count_if(F.col("accepted")).cast("bigint").alias("accepted_ops"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected_ops"),
    )


def stream_ledger(
    spark: SparkSession, data_dir: str, output_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run the ledger stream over bank_txns; return (operation rows, final balances)."""
    txns = stream_table(spark, data_dir, "bank_txns", STATEMENT_SCHEMA, max_files_per_trigger)
    ops = classify_operations(txns, "withdraw", "deposit")
    out = ledger_stream(ops)
    writer = out.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    drain(writer, checkpoint)
    rows = scan_table(spark, output_dir, out.schema)
    return rows, final_balances(rows)


def stream_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "ledger")
    _, balances = stream_ledger(spark, data_dir, f"{root}/ops", f"{root}/checkpoint")
    return balances

