"""Format conversations for training, emitting turns that conversations share only once.

Conversations that begin with the same turns share a path from the root of a prefix tree.
Sorted by their turns, they come in depth-first order; each is written as the turns that
the one before does not have. A sequence is a flat text of such turns. Every turn knows
its position (as if its conversation stood alone) and the intervals of its ancestors,
which are what it may attend to besides itself. Positions count code points.

A turn is written as ``<turn>role``, its text and ``</turn>``, on lines of their own.
Where a text itself has one of the two control strings, a backslash is put before it and
before any backslashes that lead up to it; reading takes one away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "\n</turn>\n"
TRAINED_ROLE = "assistant"
SEQUENCE_CHARS = 1 << 16
SEQUENCE_CONVERSATIONS = 1024
_CONTROL = re.compile(r"(\\*</?turn>)")
_ESCAPED = re.compile(r"\\(\\*</?turn>)")

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TURN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("parent", pa.int32()), ("attends", pa.list_(_SPAN)), ("loss", _SPAN)])
_SEQUENCE = pa.schema([("text", pa.string()), ("turns", pa.list_(_TURN)), ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])
_READ = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("trained", pa.list_(pa.string()))])
SEQUENCES = (
    "text string, turns array<struct<start: int, end: int, position: int, parent: int, "
    "attends: array<struct<start: int, end: int>>, loss: struct<start: int, end: int>>>, "
    "conversations array<struct<conv_id: long, last_turn: int>>"
)


def escape(text: str) -> str:
    """Put a backslash before control strings."""
    return _CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """A turn as written, and where its text starts. A role stays on one line."""
    head = OPEN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + CLOSE, len(head)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = []
    for part in formatted.split(CLOSE)[:-1]:
        role, _, text = part[len(OPEN) :].partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


class _Sequence:
    """One sequence under construction."""

    def __init__(self):
        self.parts, self.size, self.turns, self.members, self.path = [], 0, [], [], []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the conversation before has as well."""
        same = 0
        while same < min(len(self.path), len(turns)) and self.path[same][0] == turns[same]:
            same += 1
        return same

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        del self.path[self.shared(turns) :]
        for role, text in turns[len(self.path) :]:
            written, head = format_turn(role, text)
            parent = self.path[-1][1] if self.path else None
            position, attends = 0, []
            if parent is not None:
                above = self.turns[parent]
                position = above["position"] + above["end"] - above["start"]
                attends = [dict(a) for a in above["attends"]]
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1]["end"] = above["end"]
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
            start, end = self.size, self.size + len(written)
            loss = {"start": start + head, "end": end - len(CLOSE)} if role == TRAINED_ROLE else None
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "end": end, "position": position, "parent": parent, "attends": attends, "loss": loss})
            self.parts.append(written)
            self.size = end
        self.members.append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"text": "".join(self.parts), "turns": self.turns, "conversations": self.members}], _SEQUENCE)


def build_sequences(rows: DataFrame, sequence_chars: int = SEQUENCE_CHARS) -> DataFrame:
    """Sequences of merged conversations from rows ``conv_id, turn, role, text``.

    Columns: ``text``; ``turns`` with interval, position, parent, ``attends`` (intervals of
    the ancestors) and ``loss`` (the text of an assistant's turn, else NULL);
    ``conversations`` with the last turn of each. Turns are ordered by number, NULL first,
    then role and text; repeated rows are repeated turns. NULL roles and texts count as
    empty. A sequence is closed before it outgrows ``sequence_chars`` (one conversation may
    be longer) or 1024 conversations; shared turns are written again in the next one, so
    equal conversations of any number are spread over sequences and tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    turn = F.struct("turn", F.coalesce(F.col("role"), F.lit("")).alias("role"), text.alias("text"))
    convs = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("said"))
    convs = convs.withColumn("path", F.transform("said", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = convs.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "said")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = _Sequence()
        for batch in batches:
            for conv_id, said in zip(batch["conv_id"].to_pylist(), batch["said"]):
                turns = [(t["role"], t["text"]) for t in said.as_py()]
                more = sum(len(format_turn(*t)[0]) for t in turns[sequence.shared(turns) :])
                if sequence.members and (sequence.size + more > sequence_chars or len(sequence.members) == SEQUENCE_CONVERSATIONS):
                    yield sequence.batch()
                    sequence = _Sequence()
                sequence.add(conv_id, turns)
        if sequence.members:
            yield sequence.batch()

    return ordered.mapInArrow(build, SEQUENCES)


def read_conversations(sequences: DataFrame) -> DataFrame:
    """Conversations read back: ``conv_id, formatted, turns (role, text), trained``.

    ``trained`` holds the unescaped texts under the loss mask, in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for member in row["conversations"]:
                    last = row["turns"][member["last_turn"]]
                    spans = [*last["attends"], last]
                    formatted = "".join(row["text"][s["start"] : s["end"]] for s in spans)
                    trained, at = [], member["last_turn"]
                    while at is not None:
                        turn = row["turns"][at]
                        if turn["loss"]:
                            trained.append(unescape(row["text"][turn["loss"]["start"] : turn["loss"]["end"]]))
                        at = turn["parent"]
                    turns = [{"role": r, "text": t} for r, t in parse_turns(formatted)]
                    found.append({"conv_id": member["conv_id"], "formatted": formatted, "turns": turns, "trained": trained[::-1]})
                    if len(found) == 64:
                        yield pa.RecordBatch.from_pylist(found, _READ)
                        found = []
                if found:
                    yield pa.RecordBatch.from_pylist(found, _READ)

    return sequences.mapInArrow(read, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, trained array<string>")
