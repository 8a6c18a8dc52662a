import re
from collections import Counter

from keelson.llm.quality import Rule, default_rules, judge_quality, keep_good, order_rules, quality_report
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, words string"
PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    PROSE,
    PROSE + "\n" + PROSE,
    "\n".join(["a b c d e f g h i", "  ", "x", "a b c d e f g h i", "x", "a b c d e f g h i\r"]),
    "The The The The " * 30,
    " ".join(f"w{i}### |" for i in range(50)),
    " ".join(str(i) for i in range(100, 160)),
    "été noir \x0b\x0c naïve 😀 " * 5,
    " ".join(f"w{i % 997}" for i in range(30_000)),
]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_report_equals_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in quality_report(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_verdicts(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)] + [(4, PROSE, None)], SCHEMA)
    rows = judge_quality(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    assert {r.doc_id for r in rows if r.kept} == {4}
    assert {r.doc_id for r in rows if r.base_failed} == {0, 1, 2, 3, 5, 7, 10, 11} | {
        i for i, t in enumerate(TEXTS) if (e := expected(t))[0] < 20 or 100 * e[4] > 30 * e[0]
    }
    assert keep_good(docs).columns == docs.columns and keep_good(docs).count() == 2


def test_order_of_rules_does_not_change_the_verdict(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], SCHEMA)
    one = Rule("long", F.length("text") > 400)
    two = Rule("digits", F.col("text").rlike("[0-9]"))
    both = [{r.doc_id for r in judge_quality(docs, rules=rules).collect() if r.kept} for rules in ([one, two], [two, one])]
    assert both[0] == both[1]


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cascade_keeps_what_the_full_report_keeps(spark):
    texts = TEXTS + [PROSE + f" {i} " + sign * i for i in range(0, 26, 2) for sign in ("# ", "12 ", "so ", "x\n")]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)
    packed = docs.select("doc_id", "text")
    kept = {r.doc_id for r in judge_quality(packed).where("kept").collect()}
    for rules in (default_rules(), default_rules()[::-1]):
        assert {r.doc_id for r in keep_good(docs, rules=rules).collect()} == kept
    assert 10 < len(kept) < len(texts) - 20


def test_rules_that_reject_much_for_little_work_come_first(spark):
    sample = spark.createDataFrame([(t or "", (t or "").split()) for t in TEXTS], "text string, words array<string>")
    never, often = Rule("never", F.lit(False), ()), Rule("often", F.length("text") >= 0, ())
    assert [r.name for r in order_rules(sample, [never, often])] == ["often", "never"]
