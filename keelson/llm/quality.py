"""Quality rules for documents, run as a cascade that stops at the first rejection.

Rules look at a document's words, symbols and repetitions. They are checked one after another;
a rule, and the counts that it needs, are only worked out for documents that all rules before it
have let pass. The order comes from a sample: rules that reject many documents per second of work
come first. The order changes the cost, never the verdict. :func:`keep_good` works this way.
:func:`judge_quality` returns all counts of all documents, so only its further rules are skipped.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import WORD, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2000

REPORT = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected.

    It may use ``text`` (never NULL), ``words`` (array) and those columns of the report that
    ``needs`` names.
    """

    name: str
    rejects: Column
    needs: tuple[str, ...] = tuple(REPORT)


def base_rules() -> list[Rule]:
    """The basic limits: enough words, and few of them in repeated windows."""
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    return [
        Rule("few_words", F.col("n_words") < MIN_WORDS, ("n_words",)),
        Rule("repeated_words", repeated, ("n_words", "n_repeat_words")),
    ]


def default_rules() -> list[Rule]:
    """Language-neutral limits that running prose stays well within."""
    stutters = _beside("words", 1, lambda a, b: F.when(a == b, F.lit(1)))
    with_letter = F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]*+\p{L}"))
    return [
        Rule("symbols", F.col("n_symbols") * 10 > F.col("n_words"), ("n_words", "n_symbols")),
        Rule("word_length", ~F.col("word_chars").between(F.col("n_words") * 2, F.col("n_words") * 15), ("n_words", "word_chars")),
        Rule("repeated_lines", F.col("n_dup_lines") * 2 > F.size(F.split("text", "\n")), ("n_dup_lines",)),
        Rule("stutter", F.size(F.array_compact(stutters)) * 5 > F.col("n_words"), ("n_words",)),
        Rule("few_letters", with_letter * 10 < F.col("n_words") * 6, ("n_words",)),
    ]


def quality_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per document: ``doc`` (all its columns), ``text``, ``words`` and the counts.

    ``n_words`` words; ``word_chars`` code points in words; ``n_symbols`` characters of
    ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` words inside eight-word windows that occur twice or more in the text.
    A NULL text counts as empty.
    """
    return _with_counts(_with_words(docs, text_col), REPORT).select("doc", "text", "words", *REPORT)


def _with_words(docs: DataFrame, text_col: str) -> DataFrame:
    out = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return out.withColumn("words", words(F.col("text")))


def _with_counts(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add those counts in ``names`` that ``df`` lacks. Where text and words are NULL, they cost nothing."""
    missing = [name for name in names if name not in df.columns]
    if "n_dup_lines" in missing:
        df = df.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    df = df.withColumns({name: counts[name].cast("long") for name in missing if name in counts})
    return _with_repeated_words(df) if "n_repeat_words" in missing else df


def _beside(values: str, gap: int, combine) -> Column:
    """``combine(values[i], values[i + gap])`` for every i that has such a partner."""
    n = F.greatest(F.size(values) - gap, F.lit(0))
    return F.zip_with(F.slice(values, 1, n), F.slice(values, gap + 1, n), combine)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, computed inside each row.

    Window hashes are combined from halves (2, 4, 8 words). Only texts in which some
    window hash occurs twice are sorted to find the places.
    """
    df = df.withColumn("grams", F.transform("words", lambda w: F.xxhash64(w)))
    gap = 1
    while gap < REPEAT_WINDOW:
        df = df.withColumn("grams", _beside("grams", gap, lambda a, b: F.xxhash64(a, b)))
        gap *= 2
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = F.transform("grams", lambda gram, i: F.struct(gram.alias("gram"), i.alias("at")))
    df = df.withColumn("placed", F.when(repeats, F.sort_array(placed)))
    df = df.withColumn("same", _beside("placed", 1, lambda a, b: a["gram"] == b["gram"]))
    twice = F.zip_with(
        F.concat(F.array(F.lit(False)), "same"), F.concat("same", F.array(F.lit(False))), lambda a, b: a | b
    )
    starts = F.zip_with("placed", twice, lambda p, again: F.when(again, p["at"]))
    df = df.withColumn("starts", F.sort_array(F.array_compact(starts)))
    steps = _beside("starts", 1, lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW)))
    covered = F.aggregate(steps, F.lit(REPEAT_WINDOW), lambda total, step: total + step)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by rejected documents per second, each with the counts that ``sample`` still lacks.

    Every job is run twice, so that no rule pays for its compilation, and the time of a job
    without a rule is taken off.
    """

    def measured(df: DataFrame, rejects: Column) -> tuple[int, float]:
        counted = df.agg(F.count_if(rejects))
        times = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = counted.first()[0]
            times.append(time.perf_counter() - began)
        return rejected, min(times)

    sample = sample.persist()
    try:
        _, idle = measured(sample, F.lit(False))
        found = [measured(_with_counts(sample, rule.needs), rule.rejects) for rule in rules]
        worth = {rule.name: rejected / max(seconds - idle, 0.001) for rule, (rejected, seconds) in zip(rules, found)}
        return sorted(rules, key=lambda rule: worth[rule.name], reverse=True)
    finally:
        sample.unpersist()


def _some(docs: DataFrame, text_col: str, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` random texts; they only settle the order of rules."""
    return docs.select(text_col).sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=7)


def judge_quality(
    docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Every row of ``docs`` with its report, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30 % of them in repeated windows.
    ``kept``: within these limits and rejected by no rule. Input columns with these names
    are replaced. Repeated rows are judged alike; an empty table stays empty.
    """
    report = quality_report(docs, text_col)
    base_failed = reduce(lambda a, b: a | b, (rule.rejects for rule in base_rules()))
    sample = quality_report(_some(docs, text_col, sample_rows), text_col).drop("doc")
    rejected = F.lit(False)
    for rule in reversed(order_rules(sample, default_rules() if rules is None else rules)):
        rejected = F.when(F.coalesce(rule.rejects, F.lit(False)), F.lit(True)).otherwise(rejected)
    added = [*REPORT, "base_failed", "kept"]
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    # The row number is always positive. Being non-deterministic it keeps a filter on the
    # verdict above this step; pushed below, it would repeat the whole report.
    passed = ~rejected & (F.monotonically_increasing_id() >= 0)
    return report.withColumn("base_failed", base_failed).select(
        *own, *REPORT, "base_failed", F.when(F.col("base_failed"), F.lit(False)).otherwise(passed).alias("kept")
    )


def keep_good(
    docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their own columns only.

    The basic limits take part in the cascade. A document that a rule rejects loses its text and
    words there, so that whatever comes later has nothing to do for it.
    """
    rules = [*base_rules(), *(default_rules() if rules is None else rules)]
    sample = _with_words(_some(docs, text_col, sample_rows), text_col).drop("doc")
    judged = _with_words(docs, text_col)
    for rule in order_rules(sample, rules):
        judged = _with_counts(judged, rule.needs)
        passes = ~F.coalesce(rule.rejects, F.lit(False))
        judged = judged.withColumn("passes", passes).withColumns({c: F.when(F.col("passes"), F.col(c)) for c in ("text", "words")})
    # As in judge_quality, the row number keeps the filter from repeating the steps before it.
    kept = F.col("text").isNotNull() & (F.monotonically_increasing_id() >= 0)
    return judged.select("doc", kept.alias("kept")).where("kept").select("doc.*")
