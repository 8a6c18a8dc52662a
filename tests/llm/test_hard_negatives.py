"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

import math
import random

from keelson.llm import hard_negatives
from keelson.llm.hard_negatives import mine_hard_negatives
from pyspark.sql import functions as F

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain_negatives(rows, every):
    """All results of the definition, over every pair."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in (i for i in rows if i % every == 0):
        label, vector = rows[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor)
        for top, positive in [s for s in scores if rows[s[1]][0] == label][:5]:
            fits = [s for s in scores if rows[s[1]][0] != label and 50 * -top <= 100 * -s[0] <= 95 * -top][:3]
            out |= {(anchor, positive, rank, i, -top, -s) for rank, (s, i) in enumerate(fits, 1)}
    return out


def made_up_vectors(seed, n):
    """Vectors around few directions, on a coarse grid so that scores tie."""
    rng = random.Random(seed)
    centres = [[rng.choice([-1, 0, 1]) / 2 for _ in range(8)] for _ in range(6)]
    return [(i, rng.randrange(4), [x + rng.choice([-1, 0, 0, 1]) / 8 for x in rng.choice(centres)]) for i in range(n)]


def test_negatives_equal_all_pairs(spark, monkeypatch):
    rows = made_up_vectors(3, 900)
    rows += [(901, None, [1.0] * 8), (950, 1, None), (1000, 1, [float("nan")] * 8), (1001, 1, [None] * 8), (1002, 1, [float("inf")] * 8)]
    rows += [(None, 1, [1.0] * 8), (1050, 2, [0.5] * 3), (1051, 2, []), (1100, 77, [0.5] * 8)]
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(*rows[50], "again")] * 3, SCHEMA).repartition(5)
    want = plain_negatives(rows, 50)
    assert len(want) > 100
    for block, part in [(2048, 65536), (4, 100)]:  # one cell, and a grid of many
        monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block)
        monkeypatch.setattr(hard_negatives, "ROWS_PER_SLICE", part)
        got = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 50 == 0).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 50 == 0).collect() == []
    alone = spark.createDataFrame([(0, 1, [1.0], ""), (1, 1, [1.0], "")], SCHEMA)
    assert mine_hard_negatives(alone, F.col("vec_id") >= 0).collect() == []
