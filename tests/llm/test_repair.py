"""Repaired conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import random

from keelson.llm.repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, fault string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def plain_repair(turns):
    """(cost, audit, repaired lines) of the cheapest edits, ties by audit; ``turns`` are (role, text) in order."""
    rows, seen = [], set()
    for role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        gone = not words or (role, text) in seen
        seen.add((role, text))
        rows.append((role, text, gone, 0 if words[-1:] in tuple(".!?") and words else 3))
    full = {"u": "user", "a": "assistant"}
    best = {(len(rows), kept, 0): (0, "", ()) for kept in ("", "a")}
    for i in range(len(rows), -1, -1):
        for inserted in (2, 1, 0):  # more than two insertions in a row are never cheapest
            for kept in NEXT:
                ways = [best[i, kept, 0]] if i == len(rows) and kept in ("", "a") else []
                for r in "ua" if inserted < 2 else "":
                    if r in NEXT[kept] and (rest := best.get((i, r, inserted + 1))):
                        ways.append((rest[0] + 3, "I" + rest[1], (full[r] + ":",) + rest[2]))
                if i < len(rows):
                    role, text, gone, cut = rows[i]
                    options = [("D", 4, kept, ())]
                    if not gone:
                        options += [("K", cut, NEXT[kept][role[:1]], (f"{role}:{text}",))] if role[:1] in NEXT[kept] else []
                        options += [("R", 3 + cut, r, (f"{full[r]}:{text}",)) for r in "ua" if r in NEXT[kept]]
                    for letter, cost, after, lines in options:
                        if rest := best.get((i + 1, after, 0)):
                            ways.append((rest[0] + cost, letter + rest[1], lines + rest[2]))
                if ways:
                    best[i, kept, inserted] = min(ways)
    return best[0, "", 0]


def made_up_turns(seed, conversations, most):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut", "", " \n", "Ok. \t", "é"]
    return [
        (conv, turn, rng.choice(["user", "assistant"] * 3 + ["system", "tool", "User"]), rng.choice(texts) + rng.choice(["", f" {turn}."]))
        for conv in range(conversations)
        for turn in sorted(rng.sample(range(3 * most), rng.randint(1, most)))
    ]


def test_reports_equal_a_plain_search(spark):
    turns = made_up_turns(1, 300, 9) + [(1000, *turn[1:]) for turn in made_up_turns(2, 1, 600)]
    df = spark.createDataFrame([(*t, "x") for t in turns], SCHEMA).repartition(7)
    got = {r.conv_id: r for r in report_repairs(repair_conversations(df)).collect()}
    for conv in {t[0] for t in turns}:
        own = [t[1:] for t in turns if t[0] == conv]
        cost, audit, lines = plain_repair([t[1:] for t in own])
        row = got[conv]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        numbers = [t[0] for t in own]
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
        initials = [t[1][:1] for t in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_rows_of_edits(spark):
    turns = [
        (None, None, None, None, ""), (None, 1, "user", "Hi.", ""), (None, 1, "user", "Hi.", ""),
        (1, None, "user", "First.", ""), (1, 0, "user", "First.", ""), (1, 2, "assistant", "Last", ""),
        (2, 0, None, "Who?", ""),
    ]
    rows = repair_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    found = {(r.conv_id, r.position): (r.edit, r.turn, r.fault, r.new_role, r.text) for r in rows}
    assert found == {
        (None, 0): ("D", None, "blank", None, ""), (None, 1): ("K", 1, None, "user", "Hi."),
        (None, 2): ("D", 1, "duplicate", None, "Hi."), (None, 3): ("I", None, None, "assistant", None),
        (1, 0): ("K", None, None, "user", "First."), (1, 1): ("D", 0, "duplicate", None, "First."),
        (1, 2): ("K", 2, "truncated", "assistant", "Last"), (2, 0): ("D", 0, None, None, "Who?"),
    }
    empty = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == [] and report_repairs(empty).collect() == []
