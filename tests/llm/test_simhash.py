import random

import numpy as np
import xxhash
from keelson.llm.components import connected_components
from keelson.llm.simhash import _grid_cells, drop_near_duplicates, link_fingerprints, near_duplicate_groups, simhash_text
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, max_bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {v: find(v) for v in values}


def test_fingerprint_of_texts():
    for text in [None, "", "One", "The the THE a b", "a b c d e f " * 40, "É é \x0b x y z"]:
        assert simhash_text(text) % 2**64 == plain_simhash(text)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {(i, 1) for i in range(1, 41)} | {(i, 100) for i in range(100, 130)} | {(200, 200), (201, 200)}
    assert got == want


def test_links_connect_all_within_four_bits(spark, monkeypatch):
    monkeypatch.setattr("keelson.llm.simhash.BLOCK_ROWS", 50)
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1}
    for _ in range(6):
        center = rng.getrandbits(64)
        for _ in range(60):
            bits = rng.sample(range(64), rng.randint(0, 5))
            values.add(center ^ sum(1 << b for b in bits))
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.a % 2**64, r.b % 2**64) for r in link_fingerprints(table).collect()}
    assert all((a ^ b).bit_count() <= 4 for a, b in got)
    want = plain_groups(sorted(values), 4)
    root = plain_groups(sorted(values), -1)
    for _ in range(len(values)):
        changed = False
        for a, b in got:
            low = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = low
        if not changed:
            break
    assert root == want


def test_groups_and_dedup(spark):
    rng = random.Random(1)
    base = [f"word{rng.randrange(10**6)}" for _ in range(400)]
    other = [f"word{rng.randrange(10**6)}" for _ in range(400)]
    near = [*base[:200], "changed", *base[201:]]
    texts = {9: base, 4: near, 6: other, 2: [], 3: []}
    rows = [(k, " ".join(v), "x") for k, v in texts.items()] + [(5, None, None), (None, " ".join(other), "x"), (6, " ".join(other), "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    near_bits = (plain_simhash(rows[0][1]) ^ plain_simhash(rows[1][1])).bit_count()
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(table).collect()}
    assert groups == {9: 4 if near_bits <= 4 else 9, 4: 4, 6: 6, 2: 2, 3: 2, 5: 2, None: 6}
    out = drop_near_duplicates(table)
    assert out.columns == table.columns
    assert sorted(r.doc_id for r in out.collect()) == sorted(set(groups.values()))
    assert near_duplicate_groups(table.limit(0)).count() == 0


def test_few_fingerprints_are_compared(spark):
    """For a million random fingerprints these would be ten million comparisons."""
    prints = spark.range(30_000).select(F.xxhash64("id").alias("fingerprint"))
    sizes = _grid_cells(prints, 4).groupBy("cell").count()
    assert sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] < 10_000_000 * 0.03**2
