"""Delete passages that already occurred earlier in the corpus, wherever they stand.

Texts are cut into chunks where a gear hash of the last 32 bytes ends in zero bits. Cuts
depend on the text around them only, so after an insertion the same chunks appear again.
From each cut on, as many chunks as make up ``min_bytes`` bytes are a passage. Passages are
compared by digest, and all but the first occurrence go. Short phrases that are known
from different places are no repeat, since the whole passage must have occurred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.joins import join_groups

MIN_CHUNK = 16
CUT_BITS = 4
MIN_BYTES = 120
#: An edge of a passage moves at most this far to keep a word whole.
WORD_BYTES = 56
#: A random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
_DOC = ["doc_id", "text_hash"]


def chunk_bounds(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text start, and its end. No character is split."""
    if not data:
        return [0]
    values = np.frombuffer(data, np.uint8)
    rolled = GEAR[values]
    for step in (1, 2, 4, 8, 16):  # doubles the bytes that each sum covers
        rolled[step:] += rolled[:-step].copy() << np.uint32(step)
    after = np.flatnonzero(rolled[:-1] >> np.uint32(32 - CUT_BITS) == 0) + 1
    bounds, last = [0], 0
    for cut in after[values[after] & 0xC0 != 0x80].tolist():
        if cut - last >= MIN_CHUNK:
            bounds.append(cut)
            last = cut
    return [*bounds, len(data)]


def passage_spans(bounds: list[int], min_bytes: int) -> tuple[list[int], list[int]]:
    """Starts and ends of the shortest runs of whole chunks with ``min_bytes`` bytes.

    One begins at every cut that has enough text after it, and one more ends with the text.
    """
    cuts = np.array(bounds)
    starts = cuts[cuts + min_bytes <= cuts[-1]]
    if not len(starts):
        return [], []
    ends = cuts[np.searchsorted(cuts, starts + min_bytes)]
    if ends[-1] < cuts[-1]:
        starts, ends = np.append(starts, starts[-1]), np.append(ends, cuts[-1])
    return starts.tolist(), ends.tolist()


def _passage_batches(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        counts, starts, ends, digests = [], [], [], []
        for text in batch["text"]:
            data = (text.as_py() or "").encode()
            first, last = passage_spans(chunk_bounds(data), min_bytes)
            counts.append(len(first))
            starts += first
            ends += last
            digests += [digest(data[a:b]) for a, b in zip(first, last)]
        rows = pa.array(np.repeat(np.arange(len(counts)), counts))
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(rows),
                batch["text_hash"].take(rows),
                pa.array(starts, pa.int32()),
                pa.array(np.subtract(ends, starts), pa.int32()),
                pa.array(np.array(digests, np.uint64).astype(np.int64)),
            ],
            [*_DOC, "start", "length", "digest"],
        )


def repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id, text_hash, start, end`` of passages that occur at an earlier place."""
    passages = docs.select(*_DOC, "text").mapInArrow(
        lambda batches: _passage_batches(batches, min_bytes), "doc_id long, text_hash long, start int, length int, digest long"
    )
    place = F.struct(*_DOC, "start")
    known = passages.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return join_groups(passages, known, ["digest"]).where(place > F.col("first")).select(
        *_DOC, "start", (F.col("start") + F.col("length")).alias("end")
    )


def delete_passages(text: str, passages: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without its repeated passages, and runs of such passages that were deleted.

    Words cut by a run's edge stay whole; where no white space is near, as in text written
    without spaces, the run is cut between characters. Runs are given in code points of ``text``.
    """
    data, runs = text.encode(), []
    for start, end in sorted(set(passages)):
        if runs and runs[-1][1] >= start:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    kept, deleted, last, chars = [], [], 0, 0
    for start, end in runs:
        at = start
        while 0 < at < end and not data[at - 1 : at].isspace():
            at += 1
        start = at if at - start <= WORD_BYTES else start
        at = end
        while start < at < len(data) and not data[at - 1 : at].isspace():
            at -= 1
        end = at if end - at <= WORD_BYTES else end
        if start < end:
            kept.append(data[last:start].decode())
            length = len(data[start:end].decode())
            chars += len(kept[-1])
            deleted.append((chars, chars + length))
            last, chars = end, chars + length
    return "".join([*kept, data[last:].decode()]), deleted


def dedup_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` without later copies of repeated passages, and ``deleted`` spans.

    ``deleted`` (replaced if present) lists spans of the original text in code points.
    Places are ordered by ``doc_id`` (NULL first), text hash and position; the first keeps
    its passage. Rows with equal id and text are one document and are cut alike. A NULL
    text stays NULL; an empty table stays empty.
    """
    keyed = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").alias("text")
    )
    passages = repeated_passages(keyed, min_bytes).groupBy(*_DOC).agg(F.collect_set(F.struct("start", "end")).alias("passages"))
    passages = passages.withColumnsRenamed({"doc_id": "cut_id", "text_hash": "cut_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash"))

    @F.pandas_udf("text string, deleted array<struct<start: int, end: int>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, found):
            if text is None or ranges is None:
                rows.append((text, []))
            else:
                left, spans = delete_passages(text, [(r["start"], r["end"]) for r in ranges])
                rows.append((left, [{"start": a, "end": b} for a, b in spans]))
        return pd.DataFrame(rows, columns=["text", "deleted"])

    whole = keyed.drop("text").join(passages, same, "left")  # the text travels once, inside doc
    result = whole.select("doc", cut("doc.text", "passages").alias("cut"))
    own = [(F.col("cut.text") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns if c != "deleted"]
    return result.select(*own, F.col("cut.deleted").alias("deleted"))
