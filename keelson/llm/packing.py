"""Pack documents into sequences of equal length in which all sources keep their share.

Sources are queues of tokens, served by deficit round-robin: in every window a source
gets credit for its share of the window's tokens, gives as many whole tokens as its credit
allows and carries the rest over. The credit a source has used after any number of windows
is a closed formula, so every task finds the place of its own tokens without the others,
and deficits carry over windows and partitions alike. Windows follow each other without a
gap and are cut into sequences; only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import stored
from keelson.llm.tokens import piece_encoder

SEQUENCE_TOKENS = 4096
WINDOW_TOKENS = 64 * SEQUENCE_TOKENS
END_ID = 2

_TOKEN_NAMES = ["doc_id", "source", "part", "before", "n", "width", "ids"]
_TOKEN_TYPES = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
_PIECE_NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
_PIECE_TYPES = [pa.int64()] * 6 + [pa.binary()]
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Schedule:
    """Places of queued tokens, given the number of tokens of each source."""

    def __init__(self, totals: list[int], window_tokens: int = WINDOW_TOKENS):
        self._totals, self._all, self._window = totals, sum(totals), window_tokens
        self._given = lru_cache(maxsize=4096)(self._given_after)

    def _given_after(self, windows: int) -> list[int]:
        """Tokens that each source has given after this many windows."""
        credit = min(windows * self._window, self._all)
        return [credit * n // self._all for n in self._totals]

    def runs(self, source: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Cut tokens ``start..end`` of a source's queue by window: (place, start, end)."""
        while start < end:
            window = -(-(start + 1) * self._all // (self._window * self._totals[source])) - 1
            before, after = self._given(window), self._given(window + 1)
            stop = min(end, after[source])
            yield sum(after[:source]) + sum(before[source + 1 :]) + start, start, stop
            start = stop


def _tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids per document, with its place among its source's tokens in the same part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        width = encoder.dtype.itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        part, given = TaskContext.get().partitionId(), {}
        for batch in batches:
            sources = batch["source"].to_pylist()
            ids = [encoder.encode(text.as_py()) + end for text in batch["text"]]
            sizes, before = [len(x) // width for x in ids], []
            for source, n in zip(sources, sizes):
                before.append(given.get(source, 0))
                given[source] = before[-1] + n
            columns = [batch["doc_id"], batch["source"], [part] * len(ids), before, sizes, [width] * len(ids), ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TOKEN_TYPES)], _TOKEN_NAMES)

    slim = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return slim.mapInArrow(encode, "doc_id long, source string, part int, before long, n long, width int, ids binary")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Pieces of documents with their places in sequences.

    Needs columns ``doc_id, source, text``. Every document is its token ids followed by
    ``end_id``; a NULL text has the end only, and a NULL source is a source of its own.
    Per piece: the document's ``doc_id``, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian
    unsigned 32-bit). Repeated rows are packed as often as they occur. An empty table has
    no pieces. One number per source passes through the driver.
    """
    tokens = stored(_tokenized(docs, tokenizer_file, end_id), "tokens")
    sums = stored(tokens.groupBy("source", "part").agg(F.sum("n").alias("n")), "token-sums")
    found = sums.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.asc_nulls_last("source")).collect()
    totals, number = [r.n for r in found], {r.source: i for i, r in enumerate(found)}
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(
        F.col("source").alias("of"), F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")
    )
    queued = tokens.join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))).select(
        "doc_id", "source", (F.col("base") + F.col("before")).alias("at"), "n", "width", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(totals, window_tokens)
        for batch in batches:
            pieces = []
            for doc_id, source, at, n, width, ids in zip(*(column.to_pylist() for column in batch.columns)):
                values = np.frombuffer(ids, f"<u{width}").astype("<u4")
                for place, start, stop in schedule.runs(number[source], at, at + n):
                    while start < stop:
                        sequence, offset = divmod(place, sequence_tokens)
                        length = min(stop - start, sequence_tokens - offset)
                        own = start - at
                        pieces.append((doc_id, own, length, n, sequence, offset, values[own : own + length].tobytes()))
                        start, place = start + length, place + length
            columns = zip(*pieces) if pieces else [[]] * len(_PIECE_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES)], _PIECE_NAMES)

    return queued.mapInArrow(cut, PIECES)
