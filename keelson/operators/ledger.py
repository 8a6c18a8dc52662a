"""Ordered replay of account and card operations.

Whether an operation is accepted depends on the balance left by every earlier accepted
operation of the same account, so the replay is a scan per account in sequence order.
Operations are therefore stored in order, cut into short chunks. One sorted pass per account
finds the balance at which each chunk starts; a chunk that rejects nothing from there is
stepped over with its net effect. Then all chunks are replayed in parallel, so a busy account
is spread over many tasks. Rows stream through in Arrow batches and no account's history is
held in memory. Amounts travel as integer cents, so arithmetic is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The replay functions run in Python workers; ship this module's code with them so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = (
    "account_no string, txn_seq bigint, op string, amount_cents bigint, amount_null boolean, "
    "accepted boolean, reason string, balance_cents bigint"
)


def _cents(col: str) -> F.Column:
    return (F.col(col) * F.lit(100)).cast("bigint")


def classify_operations(txns: DataFrame, debit_op: str, credit_op: str) -> DataFrame:
    """One operation per statement line: a withdrawal alone is ``debit_op``, a deposit alone
    is ``credit_op``, anything else is 'invalid'. Amounts in cents."""
    w, d = F.col("withdrawal_amt"), F.col("deposit_amt")
    debit = w.isNotNull() & d.isNull()
    credit = d.isNotNull() & w.isNull()
    op = F.when(debit, debit_op).when(credit, credit_op).otherwise("invalid")
    amount = F.when(debit, _cents("withdrawal_amt")).when(credit, _cents("deposit_amt"))
    return txns.select(
        "account_no",
        "txn_seq",
        op.alias("op"),
        F.coalesce(amount, F.lit(0)).alias("amount_cents"),
        amount.isNull().alias("amount_null"),
    )


def _money(cents: str) -> F.Column:
    return F.col(cents).cast("decimal(38,0)") * F.lit(0.01).cast("decimal(2,2)")


@dataclass(frozen=True)
class LedgerRule:
    """A ledger rule in one form for accounts and cards.

    The replay tracks ``x``: the balance for an account, the unused credit (limit minus
    amount owed) for a card. Credits add to ``x`` (optionally rejecting negative amounts),
    debits subtract and are rejected when larger than ``x``. Reported balances are ``x``
    (accounts) or ``opening - x`` (cards: the amount owed).
    """

    debit_op: str
    credit_op: str
    opening: int
    reject_negative_credit: bool
    debit_reason: str
    report_owed: bool

    def balance(self, x: int) -> int:
        return self.opening - x if self.report_owed else x


ACCOUNT_RULE = LedgerRule("withdraw", "deposit", 0, True, "insufficient_funds", False)


def card_rule(limit_cents: int) -> LedgerRule:
    return LedgerRule("charge", "payment", limit_cents, False, "over_limit", True)


def _apply(rule: LedgerRule, op: str, amount: int, x: int) -> tuple[bool, str | None, int]:
    if op == rule.credit_op:
        if rule.reject_negative_credit and amount < 0:
            return False, "negative_deposit", x
        return True, None, x + amount
    if op == rule.debit_op:
        if amount > x:
            return False, rule.debit_reason, x
        return True, None, x - amount
    return False, "no_amount", x


def _runs(values: pd.Series) -> np.ndarray:
    """Where each run of equal neighbours starts; NULL equals NULL."""
    codes = pd.factorize(values, use_na_sentinel=True)[0]
    return np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))


def _mark_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut ordered rows into chunks of one account each, at most a batch long.

    ``chunk`` is the place of its first row, ``net`` its effect if nothing is rejected and
    ``enough`` the smallest start from which that is so.
    """
    for rows in batches:
        if rows.empty:
            continue
        firsts = _runs(rows["account_no"])
        sizes = np.diff(np.append(firsts, len(rows)))
        delta = rows["delta"].to_numpy()
        before = np.cumsum(delta) - delta
        before -= np.repeat(before[firsts], sizes)
        need = np.where(rows["debit"], -delta - before, np.iinfo("int64").min)
        rows["chunk"] = np.repeat(rows["place"].to_numpy()[firsts], sizes)
        rows["net"] = np.repeat(np.add.reduceat(delta, firsts), sizes)
        rows["enough"] = np.repeat(np.maximum.reduceat(need, firsts), sizes)
        yield rows.drop(columns=["delta", "debit"])


def _start_finder(rule: LedgerRule):
    """From rows ordered by account and place to the start of every chunk."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        account, chunk, x, stepped_over = None, None, rule.opening, False
        for rows in batches:
            if rows.empty:
                continue
            firsts = _runs(rows["chunk"])
            heads = rows.iloc[firsts]
            ops, amounts, found = rows["op"].to_numpy(), rows["amount_cents"].to_numpy(), []
            ends = np.append(firsts[1:], len(rows))
            columns = [heads[c].tolist() for c in ("account_no", "chunk", "enough", "net")]
            for first, end, owner, here, enough, net in zip(firsts, ends, *columns):
                if here != chunk:
                    if owner != account:
                        account, x = owner, rule.opening
                    chunk, stepped_over = here, x >= enough
                    found.append((here, x))
                    if stepped_over:
                        x += net
                if not stepped_over:
                    for op, amount in zip(ops[first:end].tolist(), amounts[first:end].tolist()):
                        x = _apply(rule, op, amount, x)[2]
            yield pd.DataFrame(found, columns=["chunk", "start"], dtype="int64")

    return find


def _replayer(rule: LedgerRule):
    """Replay rows ordered by place, each chunk from its ``start``."""

    def play(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, x = None, 0
        for rows in batches:
            verdicts = []
            for here, start, op, amount in zip(*[rows[c].tolist() for c in ("chunk", "start", "op", "amount_cents")]):
                if here != chunk:
                    chunk, x = here, start
                accepted, reason, x = _apply(rule, op, amount, x)
                verdicts.append((accepted, reason, rule.balance(x)))
            kept = rows[["account_no", "txn_seq", "op", "amount_cents", "amount_null"]].reset_index(drop=True)
            yield kept.join(pd.DataFrame(verdicts, columns=["accepted", "reason", "balance_cents"]))

    return play


def replay(ops: DataFrame, rule: LedgerRule, scratch_dir: str, partitions: int | None = None) -> DataFrame:
    """Replay classified operations per account in txn_seq order under ``rule``.

    Three steps, whatever the size of an account or the number of rejections: operations are
    range-partitioned by account and sequence and stored with their chunks; the start of
    every chunk is found and stored; all chunks are replayed. Both tables go to
    ``scratch_dir``. Operations that share a sequence number are ordered by kind and amount.
    """
    spark = ops.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    op, amount = F.col("op"), F.col("amount_cents")
    ignored = F.lit(rule.reject_negative_credit) & (amount < 0)
    delta = F.when((op == rule.credit_op) & ~ignored, amount).when(op == rule.debit_op, -amount).otherwise(F.lit(0))
    ordered = (
        ops.withColumns({"delta": delta.cast("bigint"), "debit": op == rule.debit_op})
        .repartitionByRange(n, "account_no", "txn_seq")
        .sortWithinPartitions("account_no", "txn_seq", "op", "amount_cents")
        .withColumn("place", F.monotonically_increasing_id())
    )
    stored = "account_no string, txn_seq bigint, op string, amount_cents bigint, amount_null boolean, place bigint, chunk bigint, net bigint, enough bigint"
    ordered.mapInPandas(_mark_chunks, stored).write.parquet(f"{scratch_dir}/operations")
    rows = spark.read.schema(stored).parquet(f"{scratch_dir}/operations")

    by_account = rows.select("account_no", "place", "chunk", "enough", "net", "op", "amount_cents")
    by_account = by_account.repartition(n, "account_no").sortWithinPartitions("account_no", "place")
    by_account.mapInPandas(_start_finder(rule), "chunk bigint, start bigint").write.parquet(f"{scratch_dir}/starts")
    starts = spark.read.schema("chunk bigint, start bigint").parquet(f"{scratch_dir}/starts")

    full = rows.drop("net", "enough").join(starts, "chunk").repartition(n, "chunk").sortWithinPartitions("place")
    return _ledger_rows(full.mapInPandas(_replayer(rule), OUTPUT_SCHEMA))


def _ledger_rows(out: DataFrame) -> DataFrame:
    return out.select(
        "account_no",
        "txn_seq",
        "op",
        F.when(~F.col("amount_null"), _money("amount_cents")).cast("decimal(18,2)").alias("amount"),
        "accepted",
        "reason",
        _money("balance_cents").cast("decimal(38,2)").alias("balance_after"),
    )


def account_ledger(txns: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    from keelson.session import fresh_path

    scratch = scratch_dir or fresh_path(txns.sparkSession, "account-ledger")
    return replay(classify_operations(txns, "withdraw", "deposit"), ACCOUNT_RULE, scratch)


def card_ledger(txns: DataFrame, credit_limit: str = "5000.00", scratch_dir: str | None = None) -> DataFrame:
    from decimal import Decimal

    from keelson.session import fresh_path

    limit = int(Decimal(credit_limit) * 100)
    scratch = scratch_dir or fresh_path(txns.sparkSession, "card-ledger")
    return replay(classify_operations(txns, "charge", "payment"), card_rule(limit), scratch)
