from keelson.llm.chat import build_sequences, escape, format_turn, parse_turns, read_conversations, unescape

SCHEMA = "conv_id long, turn long, role string, text string, path string"
# Made-up turns with control strings and backslashes.
ODD = ["</turn>", "\\</turn> x", "\\\\<turn>\n</turn>\n", "a\\", "\n</turn>", "<turn>user\nhi\n</turn>\n", "", "\n", "\\n"]


def test_escaping_is_reversible():
    for text in ODD:
        assert unescape(escape(text)) == text
        for role in ["assistant", "", "a\nb\\", "<turn>", "\\n"]:
            assert parse_turns(format_turn(role, text)[0] + format_turn("x", text)[0]) == [(role, text), ("x", text)]


def test_conversations_come_back_and_shared_turns_are_written_once(spark):
    rows = []
    for c in range(60):  # made-up conversations that share a first turn, half of them equal
        rows += [(c, 0, "user", "same question", "x"), (c, 1, "assistant", f"answer {c % 30}", "x"), (c, 2, "user", ODD[c % 9], None)]
        rows += [(c, 3, "assistant", ODD[(c + c // 30) % 9], None)]
    rows += [(100, None, None, None, None), (100, 5, "assistant", "late", None), (None, 0, "assistant", "no id", None), (101, 1, "user", "u" * 3000, None)]
    rows += [(102, 1, "user", "twice", None)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    want = {}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        want.setdefault(c, []).append((role or "", text or ""))
    sequences = build_sequences(table.repartition(3), sequence_chars=2000)
    got = read_conversations(sequences).collect()
    assert len(got) == len(want)
    for r in got:
        assert [tuple(t) for t in r.turns] == want[r.conv_id]
        assert r.trained == [text for role, text in want[r.conv_id] if role == "assistant"]
        assert r.formatted == "".join(format_turn(*t)[0] for t in want[r.conv_id])
    built = sequences.collect()
    assert sum(s.text.count("same question") for s in built) <= len(built) < 30
    for s in built:
        for t in s.turns:
            assert t.position == sum(a.end - a.start for a in t.attends)
    assert build_sequences(table.limit(0)).count() == 0
