"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of a text's
word shingles. Fingerprints at most ``max_bits`` bits apart are linked, and documents
reachable over links form a group.

Candidates come from an embedding: a fingerprint is cut into segments of two bits, and
each becomes its number of ones. One differing bit changes one count by one, so the
Manhattan distance between count vectors never exceeds the number of differing bits. Cut
the vector into twice as many groups as bits may differ: two linked fingerprints have equal
counts in at least half of them. Every half of the groups thus spans a grid, linked fingerprints
meet in a cell of some grid, and only there are they compared, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.text import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK_ROWS = 4096
_EVEN_BITS = 0x5555555555555555


def simhash_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[k - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints for a column of texts."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash_text(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(text)


def _grid_cells(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``(cell, fingerprint)``: the cell of each fingerprint in every grid."""
    groups = max(1, 2 * max_bits)
    masks = [sum(3 << (2 * int(s)) for s in group) for group in np.array_split(np.arange(32), groups)]
    signed = [int(np.uint64(sum(half)).astype(np.int64)) for half in combinations(masks, groups - max_bits)]
    even = F.col("fingerprint").bitwiseAND(F.lit(_EVEN_BITS))
    odd = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(_EVEN_BITS))
    counts = even.bitwiseXOR(odd).bitwiseOR(F.shiftleft(even.bitwiseAND(odd), 1))  # 0, 1 or 2 in each pair of bits
    cells = F.array(*(F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    return fingerprints.select("fingerprint", counts.alias("counts")).select(F.explode(cells).alias("cell"), "fingerprint")


def _link_group(values: np.ndarray, blocks: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is linked in one cell: at most one less than its values.

    With values of two blocks, only pairs across the blocks are compared.
    """
    group = np.arange(len(values))
    across = blocks[0] != blocks[-1]
    links = []
    for i in range(len(values) - 1):
        near = np.bitwise_count(values[i + 1 :] ^ values[i]) <= max_bits
        near &= group[i + 1 :] != group[i]
        if across:
            near &= blocks[i + 1 :] != blocks[i]
        for j in np.flatnonzero(near) + i + 1:
            if group[j] != group[i]:
                links.append((values[i], values[j]))
                group[group == group[j]] = group[i]
    return links


def _link_cells(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each cell; rows arrive sorted by cell and pair of blocks."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        key = rows[["cell", "low", "high"]].to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        rest = rows.iloc[last:]
        if last:
            yield _links_of(rows.iloc[:last], np.concatenate([[0], cuts]), max_bits)
    if rest is not None and len(rest):
        yield _links_of(rest, np.array([0, len(rest)]), max_bits)


def _links_of(rows: pd.DataFrame, bounds: np.ndarray, max_bits: int) -> pd.DataFrame:
    values = rows["fingerprint"].to_numpy().astype(np.uint64)
    blocks = rows["block"].to_numpy()
    sizes = np.diff(bounds)
    links: list[tuple[int, int]] = []
    pairs = bounds[:-1][sizes == 2]
    near = pairs[(np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits)]
    links += zip(values[near], values[near + 1])
    for a, b in zip(bounds[:-1][sizes > 2], bounds[1:][sizes > 2]):
        links += _link_group(values[a:b], blocks[a:b], max_bits)
    return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).astype(np.int64), columns=["a", "b"])


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` over distinct fingerprints that connect all within ``max_bits`` bits.

    Cells with one fingerprint are dropped. A crowded cell is cut into blocks, and every
    pair of blocks is compared in a task of its own, so no group outgrows a task.
    """
    cells = _grid_cells(fingerprints, max_bits)
    crowd = cells.withColumn("count", F.count("*").over(Window.partitionBy("cell"))).where("count > 1")  # one shuffle; large cells spill
    placed = crowd.select("cell", "fingerprint", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = other.select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "fingerprint"
    )
    dealt = pairs.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high", "block")
    return dealt.mapInPandas(lambda batches: _link_cells(batches, max_bits), "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document ``doc_id, text_hash, fingerprint, component_id, first_hash``.

    ``component_id`` is the least id reachable over links and ``first_hash`` the text hash
    of that document (NULL ids come after all others). Copies share a fingerprint, which is
    compared once. Texts without words have fingerprint 0 and are linked like any other.
    """
    prints = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    unique = prints.groupBy("fingerprint").agg(first.alias("first"))
    roots = connected_components(link_fingerprints(unique.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = unique.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("head"))
    labels = rooted.select("fingerprint", "root").join(heads, "root").select("fingerprint", "head")
    return prints.join(labels, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("head.doc_id").alias("component_id"), F.col("head.text_hash").alias("first_hash")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the least id.

    Of rows with equal id and text one stays. Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.select(F.col("component_id").alias("kept_id"), F.col("first_hash").alias("kept_hash")).distinct()
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return keyed.join(kept, same).dropDuplicates(["doc_id", "text_hash"]).select("doc.*")
