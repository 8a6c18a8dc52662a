"""Delete runs of lines that already occurred earlier in the corpus.

A run counts when its lines hold at least ``min_words`` words together. Method: winnowing.
From every line a window of following lines is taken, just long enough to hold
``min_words`` words, and the smallest line hash in it is a fingerprint. Two places that
share a run share its windows, and so at least one fingerprint. Windows whose fingerprint
occurs in one place only are dropped. The others are compared by a hash of all their
lines, which extends matches forwards; windows that end at a line extend them backwards.
Together they cover a shared run from its first to its last line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import stored, word_count
from keelson.operators.joins import join_groups

MIN_WORDS = 50
_DOC = ["doc_id", "text_hash"]


def _document_lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a word; rows with equal id and text count once."""
    lines = (
        docs.select(*_DOC, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(*_DOC, "line_no", F.xxhash64("line").alias("line_hash"), word_count(F.col("line")).alias("n"))
        .where("n > 0")
        .repartition(*_DOC)
        .dropDuplicates([*_DOC, "line_no"])
    )
    by_line = Window.partitionBy(*_DOC).orderBy("line_no")
    return lines.withColumn("through", F.sum("n").over(by_line)).withColumn("before", F.col("through") - F.col("n"))


def line_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Windows of at least ``min_words`` words starting or ending at each line.

    Columns: the document, ``start`` and ``end`` line, ``lines_hash`` over all lines and
    the ``fingerprint`` (smallest line hash) with its line ``at``.
    """
    document = Window.partitionBy(*_DOC)
    frames = [
        document.orderBy("before").rangeBetween(0, min_words - 1),
        document.orderBy("through").rangeBetween(1 - min_words, 0),
    ]
    line = F.struct("line_hash", "line_no")
    found = _document_lines(docs).select(
        *_DOC,
        *(F.when(F.sum("n").over(f) >= min_words, F.collect_list(line).over(f)).alias(f"w{i}") for i, f in enumerate(frames)),
    )
    window = F.col("w")
    return (
        found.select(*_DOC, F.explode(F.array_compact(F.array("w0", "w1"))).alias("w"))
        .select(
            *_DOC,
            window[0]["line_no"].alias("start"),
            F.element_at(window, -1)["line_no"].alias("end"),
            F.xxhash64(window["line_hash"]).alias("lines_hash"),
            F.array_min(window).alias("least"),
        )
        .select(*_DOC, "start", "end", "lines_hash", F.col("least.line_hash").alias("fingerprint"), F.col("least.line_no").alias("at"))
    )


def _place(line: str) -> Column:
    return F.struct(*_DOC, F.col(line).alias("line"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Windows whose lines occur, in the same order, at an earlier place."""
    windows = stored(line_windows(docs, min_words), "line-windows")
    shared = (
        windows.groupBy("fingerprint")
        .agg(F.min(_place("at")).alias("first"), F.max(_place("at")).alias("last"))
        .where("first != last")
        .select("fingerprint")
    )
    matched = join_groups(windows, shared, ["fingerprint"], "left_semi")
    first = matched.groupBy("lines_hash").agg(F.min(_place("start")).alias("first"), F.max(_place("start")).alias("last"))
    return join_groups(matched, first.where("first != last"), ["lines_hash"]).where(_place("start") > F.col("first")).select(*_DOC, "start", "end")


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines.

    ``text`` loses the lines, and ``deleted_lines`` (replaced if present) counts them.
    Places are ordered by ``doc_id`` (NULL first), then text hash, then line; the first
    place keeps the run. Lines without a word neither make nor break a run and go when
    they lie inside one. Rows with equal id and text are one document and are cut alike.
    A NULL text stays NULL; an empty table stays empty.
    """
    keyed = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").alias("text")
    )
    runs = (
        repeated_runs(keyed, min_words)
        .groupBy(*_DOC)
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("deleted"))
        .select(F.col("doc_id").alias("run_id"), F.col("text_hash").alias("run_hash"), "deleted")
    )
    joined = keyed.join(
        runs, F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("text_hash") == F.col("run_hash")), "left"
    ).withColumn("lines", F.when(F.col("deleted").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "deleted")
    joined = joined.withColumn("left", F.when(F.col("deleted").isNotNull(), left))
    kept = F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")
    own = [
        (F.when(F.col("left").isNotNull(), kept).otherwise(F.col("text")) if c == "text" else F.col("doc")[c]).alias(c)
        for c in docs.columns
        if c != "deleted_lines"
    ]
    return joined.select(*own, F.when(F.col("deleted").isNull(), 0).otherwise(F.size("deleted")).alias("deleted_lines"))
