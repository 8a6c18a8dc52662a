"""Repair the structure of conversations at the least cost.

A sound conversation may start with a system turn; then user and assistant alternate, the
assistant has the last word, and no turn is blank, repeated or cut off. Four edits lead
there: keep a turn (K), give it the role that fits (R), delete it (D), or insert an empty
turn (I).

Each turn spans a small lattice: nodes are what was kept last, before and after the turn,
and arcs are edits with whole-number costs. An auction finds the cheapest way through it. It
extends a path over the best arc, and where even that costs more than the node's price, it
raises the price and steps back. The prices that remain are exact; arcs whose cost equals
the difference of prices are on a cheapest way. Prices are settled from the last turn to
the first. The edits are then read off from the first turn to the last, always over the
first letter in the alphabet. Only the prices of one turn are in memory at a time, however
long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.joins import join_groups

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: What was kept last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Role initials that may follow each, and what was then kept last.
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
SOUND_ENDS = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Prices behind the end of a conversation, a digit each.
END = "0000"


def _arcs(turn: str, kept: int) -> list[tuple[str, int, int, bool]]:
    """Edits at a turn as ``(letter, cost, kept last, turn is done)``.

    ``turn`` is the initial of its role, followed by ``~`` if the text is cut off; at the end
    of a conversation it is empty.
    """
    fitting = ASSISTANT if kept == USER else USER
    arcs = [("I", COSTS["I"], fitting, False)]
    if not turn:
        return arcs + [("", 0, kept, True)] * (kept in SOUND_ENDS)
    extra = TRUNCATED_COST * turn.endswith("~")
    arcs += [("D", COSTS["D"], kept, True), ("R", COSTS["R"] + extra, fitting, True)]
    return arcs + [("K", COSTS["K"] + extra, after, True) for initial, after in FOLLOWS[kept].items() if initial == turn[0]]


@lru_cache(maxsize=4096)
def settle_prices(turn: str, later: str) -> tuple[int, ...]:
    """Least cost from before a turn to the end, by what was kept last; ``later`` holds that from after it."""
    prices, settled = [0, 0, 0, 0], set()
    for origin in range(4):
        path = [origin]
        while path:
            ways = [(cost + (int(later[kept]) if done else prices[kept]), done, kept) for _, cost, kept, done in _arcs(turn, path[-1])]
            best, done, kept = min(ways)
            if prices[path[-1]] < best:  # contract
                prices[path[-1]] = best
                if len(path) > 1:
                    path.pop()
            elif done or kept in settled:
                settled.update(path)
                path = []
            else:  # extend
                path.append(kept)
    return tuple(prices)


def _relative(prices: tuple[int, ...]) -> str:
    """Prices above the least of them; as turns can be inserted, they differ by less than ten."""
    return "".join(str(price - min(prices)) for price in prices)


@lru_cache(maxsize=4096)
def trace_edits(turn: str, later: str, kept: int) -> list[tuple[str, int]]:
    """The alphabetically first of the cheapest edits at a turn, each with what is then kept last."""
    prices, edits, done = settle_prices(turn, later), [], False
    while not done:
        tight = [a for a in _arcs(turn, kept) if prices[kept] == a[1] + (int(later[a[2]]) if a[3] else prices[a[2]])]
        letter, _, kept, done = min(tight)
        edits += [(letter, kept)] if letter else []
    return edits


def _price_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each turn the prices from after it; turns come from the last to the first."""
    later = END
    for batch in batches:
        prices = []
        for form, number in zip(batch["form"].to_pylist(), batch["number"].to_pylist()):
            if number == 1:
                later = _relative(settle_prices("", END))
            prices.append(later)
            if form:
                later = _relative(settle_prices(form, later))
        yield batch.append_column("later", pa.array(prices, pa.string()))


def _edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of edits; turns come from the first to the last."""
    kept = position = 0
    for batch in batches:
        rows: list[tuple[int, int | None, int, str, str | None]] = []
        columns = [batch[name].to_pylist() for name in ("first", "number", "form", "later", "role")]
        for i, (first, number, form, later, role) in enumerate(zip(*columns)):
            if first:
                kept = position = 0
            edits = trace_edits(form, later, kept) if form else [("D", kept)]
            kept = edits[-1][1]
            if number == 1:
                edits = edits + trace_edits("", END, kept)
            for letter, after in edits:
                new_role = {"K": role, "D": None}.get(letter, ROLES.get(after))
                rows.append((i, None if letter == "I" else i, position, letter, new_role))
                position += 1
        owner, source, positions, letters, roles = zip(*rows) if rows else [()] * 5
        source = pa.array(source, pa.int32())
        old = [batch[name].take(source) for name in ("turn", "role", "fault", "text")]
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"].take(pa.array(owner, pa.int32())), pa.array(positions, pa.int64()), pa.array(letters, pa.string()), *old, pa.array(roles, pa.string())],
            ["conv_id", "position", "edit", "turn", "role", "fault", "text", "new_role"],
        )


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with the first ``fault`` of each turn, its ``number`` from the end, and whether it is ``first``.

    ``blank``: no visible character; ``duplicate``: role and text occurred earlier in the
    conversation; ``truncated``: the last visible character ends no sentence.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ).withColumn("said", F.xxhash64("role", "text"))
    said = rows.groupBy("conv_id", "said").agg(
        F.count("*").alias("times"), F.min("turn").alias("first_turn"), F.bool_or(F.col("turn").isNull()).alias("without_turn")
    )
    rows = join_groups(rows, said.where("times > 1").drop("times"), ["conv_id", "said"], "left")
    again = F.when(F.col("without_turn"), F.col("turn").isNotNull()).otherwise(F.col("turn") > F.col("first_turn"))
    backwards = Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"))
    place = F.struct("turn", "said")
    before = F.lead(place).over(backwards)
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.coalesce(again, F.lit(False)) | before.eqNullSafe(place), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.select(
        "conv_id", "turn", "role", "text", fault.alias("fault"), F.row_number().over(backwards).alias("number"), before.isNull().alias("first")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` sound, one row per edit.

    Needs ``conv_id, turn, role, text``; other columns are left out. Turns are taken in order of
    ``turn`` (NULL first), then role and text. Returns ``conv_id``, ``position`` (the edit's
    place in its conversation, from 0), ``edit`` (K, R, D or I), the old ``turn``, ``role``,
    ``fault`` and ``text`` (NULL for inserted turns) and ``new_role`` (NULL for deleted ones).
    A repaired conversation is its rows with a ``new_role``; inserted texts are empty.

    A NULL role or text counts as empty. Blank and repeated turns are always deleted. No
    turns, no rows. The rows of a conversation stand together and in order in one partition.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    form = F.when(F.col("fault").isNull(), known).when(F.col("fault") == "truncated", F.concat(known, F.lit("~")))
    rows = find_faults(turns).withColumn("form", form).sortWithinPartitions("conv_id", "number")
    conv_id = rows.schema["conv_id"].dataType.simpleString()
    turn = "turn long, role string, fault string, text string"
    priced = rows.select("conv_id", "turn", "role", "fault", "text", "number", "first", "form").mapInArrow(
        _price_turns, f"conv_id {conv_id}, {turn}, number int, first boolean, form string, later string"
    )
    return priced.sortWithinPartitions("conv_id", F.desc("number")).mapInArrow(
        _edit_turns, f"conv_id {conv_id}, position long, edit string, {turn}, new_role string"
    )


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, which must come straight from ``repair_conversations``.

    ``gaps`` (missing turn numbers), turns found ``blank``, ``duplicate`` and ``truncated``,
    neighbours whose roles don't alternate (``illegal``), the ``cost`` of all edits, their
    letters (``audit``) and a SHA-256 digest of the repaired ``role:text`` lines.
    """
    conv_id = edits.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return edits.mapInArrow(_report, f"conv_id {conv_id}, {counts}, audit string, repaired_sha256 string")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    one: _Report | None = None
    for batch in batches:
        done = []
        for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "position", "edit", "turn", "role", "fault", "text", "new_role"))):
            if row[1] == 0:
                done += [one.row()] if one else []
                one = _Report(row[0])
            one.add(*row[2:])
        if done:
            yield _batch(done, names, batch.schema.field("conv_id").type)
        conv_type = batch.schema.field("conv_id").type
    if one:
        yield _batch([one.row()], names, conv_type)


def _batch(rows: list[tuple], names: list[str], conv_type: pa.DataType) -> pa.RecordBatch:
    types = [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


class _Report:
    """Figures of one conversation, kept up edit by edit."""

    def __init__(self, conv_id: object):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, Counter(), 0, 0
        self.first_turn = self.last_turn = self.last_role = None
        self.turns, self.letters, self.digest, self.lines = 0, [], hashlib.sha256(), 0

    def add(self, edit: str, turn: int | None, role: str | None, fault: str | None, text: str | None, new_role: str | None) -> None:
        self.letters.append(edit)
        self.cost += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au")
            self.last_role = role
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
        if new_role is not None:
            self.digest.update(f"{chr(10) * (self.lines > 0)}{new_role}:{text or ''}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        counts = (self.faults[f] for f in ("blank", "duplicate", "truncated"))
        return self.conv_id, gaps, *counts, self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()
