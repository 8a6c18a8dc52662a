import random
import re

from keelson.llm.line_dedup import dedup_lines

SCHEMA = "doc_id long, text string, deleted string, lines string"


def expected(docs, min_words):
    """Lines in a run of at least min_words words that occurs at an earlier place."""
    seen_first = {}
    marked = {}
    split = {}
    for key in sorted(set(docs)):
        lines = [(i, x) for i, x in enumerate(key[1].split("\n")) if re.search(r"[^ \t\r\x0b\x0c]", x)]
        split[key] = lines
        for a in range(len(lines)):
            total = 0
            for b in range(a, len(lines)):
                total += len(lines[b][1].split())
                if total >= min_words:
                    run = tuple(x for _, x in lines[a : b + 1])
                    place = (key, a)
                    if seen_first.setdefault(run, place) != place:
                        marked.setdefault(key, set()).update(range(lines[a][0], lines[b][0] + 1))
    return {k: "\n".join(x for i, x in enumerate(k[1].split("\n")) if i not in marked.get(k, ())) for k in split}


def test_equals_a_search_over_all_runs(spark):
    rng = random.Random(3)
    pool = [" ".join(f"w{rng.randrange(9)}" for _ in range(rng.randint(1, 6))) for _ in range(8)] + ["", " "]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14)))) for i in range(40)]
    docs += [(100, "\n".join(pool)), (101, "\n".join(pool) + "\nnew"), (102, "own line\n" + "\n".join(pool[2:]))]
    table = spark.createDataFrame([(*d, "x", None) for d in docs], SCHEMA)
    got = {r.doc_id: r.text for r in dedup_lines(table, min_words=10).collect()}
    # distinct ids: the place order is the order of ids
    assert got == {k[0]: v for k, v in expected(docs, 10).items()}
    assert any(len(v) < len(t) for (_, t), v in zip(docs, [got[d[0]] for d in docs], strict=True))


def test_long_line_shared_by_documents(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    rows = [(3, f"c start\n{passage}\nc end"), (1, f"a start\n{passage}"), (2, "short\nshort\nshort"), (9, "short")]
    got = {r.doc_id: (r.text, r.deleted_lines) for r in dedup_lines(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)).collect()}
    assert got == {1: (f"a start\n{passage}", 0), 3: ("c start\nc end", 1), 2: ("short\nshort\nshort", 0), 9: ("short", 0)}


def test_nulls_copies_and_empty_tables(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(None, passage), (5, passage), (5, passage), (6, None), (None, None), (7, ""), (8, passage + " " + passage * 300)]
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    out = dedup_lines(table)
    assert out.columns == ["doc_id", "text", "deleted", "lines", "deleted_lines"]
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    assert got == sorted([(None, passage), (5, ""), (5, ""), (6, None), (None, None), (7, ""), rows[-1]], key=str)
    assert dedup_lines(table.limit(0)).count() == 0
