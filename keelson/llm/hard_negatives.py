"""Hard negatives for training embedding models.

For an anchor and each of its nearest rows of the same label (its positives), hard negatives
are rows of another label that score close to the positive, yet clearly below it.

Every anchor meets every row, in blocks: a task holds some anchors and streams a slice of
the rows past them. Of all pairs it keeps those that can still count, at most a few per
anchor: first the best positives, then, once these are known, the best rows inside each
positive's window of scores. What is left is sorted by anchor and falling score. One pass over
that order opens a window at each positive and gives out negatives as they come, so no
anchor's pairs are ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import stored

ANCHORS_PER_BLOCK = 2048
ROWS_PER_SLICE = 65536
#: Rows that are scored at a time.
STEP_ROWS = 1024
SCALE = 256


def quantized(vectors: pa.Array, scale: int = SCALE) -> np.ndarray:
    """``floor(scale * x)`` of each component; short vectors end in zeros.

    Components are limited so that inner products stay exact in 64-bit floats: with 64
    dimensions to about 11 million, far beyond those of embeddings.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), width))
    most = np.floor(np.sqrt(2.0**53 / max(width, 1)))
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -most, most)
    return out


class BestPairs:
    """The best rows of each anchor in each of its windows of scores, from a stream of rows.

    The arrays ``low`` and ``high`` of ``anchors`` bound the scores of each window. ``same`` chooses rows of the anchor's label or of the others.
    """

    def __init__(self, anchors: pa.Table, same: bool, most: int):
        anchors = anchors.combine_chunks()
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors, self.same, self.most = quantized(anchors["embedding"].chunk(0)), same, most
        low, high = anchors["low"].to_pylist(), anchors["high"].to_pylist()
        width = max(map(len, low))
        self.low = np.array([row + [np.inf] * (width - len(row)) for row in low])
        self.high = np.array([row + [-np.inf] * (width - len(row)) for row in high])
        self.group, self.score, self.row = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        shared = min(vectors.shape[1], self.vectors.shape[1])
        for at in range(0, len(ids), STEP_ROWS):
            part = slice(at, at + STEP_ROWS)
            scores = self.vectors[:, :shared] @ vectors[part, :shared].T
            alike = self.labels[:, None] == labels[part]
            fits = alike & (self.ids[:, None] != ids[part]) if self.same else ~alike
            found = [(self.group, self.score, self.row)]
            for window in range(self.low.shape[1]):
                hit = fits & (scores >= self.low[:, window, None]) & (scores <= self.high[:, window, None])
                anchor, row = np.nonzero(hit)
                found.append((anchor * self.low.shape[1] + window, scores[anchor, row], ids[part][row]))
            self._keep(*map(np.concatenate, zip(*found)))

    def _keep(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        """Keep the best of each group, and let later rows of a full group do no worse than its last."""
        if len(group) == len(self.group):
            return
        order = np.lexsort((row, -score, group))
        group, score, row = group[order], score[order], row[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        kept = rank < self.most
        self.group, self.score, self.row = group[kept], score[kept], row[kept]
        full = self.group[rank[kept] == self.most - 1]
        self.low.reshape(-1)[full] = self.score[rank[kept] == self.most - 1]

    def batch(self) -> pa.RecordBatch:
        """``anchor_id, score, vec_id``, each pair once."""
        pairs = np.stack([self.ids[self.group // self.low.shape[1]], self.score.astype(np.int64), self.row], axis=1)
        return pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(pairs, axis=0).T)), ["anchor_id", "score", "vec_id"])


def _cells(rows: DataFrame, anchors: DataFrame, blocks: int, slices: int) -> DataFrame:
    """Each block of anchors next to each slice of rows: a task gets the anchors first, then the rows."""

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    columns = ["vec_id", "label", "embedding", "low", "high"]
    asked = anchors.select(dealt(blocks).alias("block"), every(slices).alias("slice"), F.lit(False).alias("seen"), *columns)
    free = rows.withColumns({c: F.lit(None).cast("array<double>") for c in ("low", "high")})
    seen = free.select(every(blocks).alias("block"), dealt(slices).alias("slice"), F.lit(True).alias("seen"), *columns)
    order = ["block", "slice", "seen", "vec_id", "label", "embedding"]
    return asked.union(seen).repartition(blocks * slices, "block", "slice").sortWithinPartitions(*order)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Cut batches by cell and kind of row; of rows with equal ids the first stays."""
    last = np.full((1, 4), -1)
    for batch in batches:
        place = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("block", "slice", "seen", "vec_id")], axis=1)
        before = np.vstack([last, place[:-1]])
        new, last = (place != before).any(axis=1), place[-1:]
        batch, place = batch.filter(pa.array(new)), place[new]
        cuts = np.flatnonzero((place[1:, :3] != place[:-1, :3]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(place)]):
            if start < end:
                yield (int(place[start, 0]), int(place[start, 1])), bool(place[start, 2]), batch.slice(start, end - start)


def _best_pairs(rows: DataFrame, anchors: DataFrame, blocks: int, slices: int, same: bool, most: int) -> DataFrame:
    """``anchor_id, score, vec_id``: from each slice of rows, the best of every window of every anchor.

    Windows are two arrays of ``anchors``, ``low`` and ``high``, with one score for each window.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, best, anchors = None, None, []
        for here, seen, part in _parts(batches):
            if here != cell:
                if best:
                    yield best.batch()
                cell, best, anchors = here, None, []
            if not seen:
                anchors.append(part)
                continue
            if anchors:
                best, anchors = BestPairs(pa.Table.from_batches(anchors), same, most), []
            if best:
                best.add(part["vec_id"].to_numpy(), part["label"].to_numpy(), quantized(part["embedding"]))
        if best:
            yield best.batch()

    return _cells(rows, anchors, blocks, slices).mapInArrow(scan, "anchor_id long, score long, vec_id long")


def _open_windows(batches: Iterator[pd.DataFrame], negatives: int, least: int, most: int) -> Iterator[pd.DataFrame]:
    """Give out each positive's negatives; pairs come by anchor and falling score, positives first."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for anchor_id, score, negative, row in zip(*(batch[c].tolist() for c in ("anchor_id", "score", "negative", "vec_id"))):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not negative:
                windows.append([row, score, 0])
                continue
            for window in windows:
                positive, top, given = window
                if given < negatives and least * top <= 100 * score <= most * top:
                    window[2] += 1
                    out.append((anchor, positive, given + 1, row, top, score))
        yield pd.DataFrame(out, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """Hard negatives of the rows that satisfy ``anchors``, for each of their positives.

    Needs ``vec_id`` (whole number), ``label`` and ``embedding`` (array of numbers); other columns
    are left out. A score is the inner product of two quantized vectors. An anchor's positives
    are the ``positives`` other rows of its label with the highest scores. Each gets up to
    ``negatives`` rows of other labels, the highest first, whose scores are ``least_percent`` to
    ``most_percent`` of its own. Equal scores go by the smaller ``vec_id``. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a NULL id, label, vector or component, or with a component that is not
    finite, take no part. Rows with equal ids count once. A table without anchors or
    without other labels has no negatives.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    rows = vectors.where(whole).select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), "embedding", anchors.alias("asks"))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("asks")).first()
    grid = max(1, -(-n_anchors // ANCHORS_PER_BLOCK)), max(1, -(-n_rows // ROWS_PER_SLICE))
    asking = rows.where("asks").drop("asks")

    anything = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    near = _best_pairs(rows, asking.withColumns(anything), *grid, same=True, most=positives)
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = stored(near.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= positives).drop("rank"), "positives")

    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.ceil(F.col("score") * least_percent / 100).cast("double")).alias("low"),
        F.collect_list(F.floor(F.col("score") * most_percent / 100).cast("double")).alias("high"),
    )
    hard = _best_pairs(rows, asking.join(windows, "vec_id"), *grid, same=False, most=negatives)
    pairs = near.withColumn("negative", F.lit(False)).unionByName(hard.withColumn("negative", F.lit(True)))
    return (
        pairs.repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
        .mapInPandas(
            lambda batches: _open_windows(batches, negatives, least_percent, most_percent),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    )
