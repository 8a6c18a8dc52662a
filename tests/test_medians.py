import random
from statistics import median_high, median_low

from keelson.operators.medians import group_medians


def test_medians_of_odd_even_and_empty_groups(spark):
    rng = random.Random(1)
    groups = {k: [rng.choice([None, 1, 2, 3, 9]) for _ in range(k)] for k in range(1, 40)} | {50: [None]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, v int")
    known = {k: [v for v in vs if v is not None] for k, vs in groups.items()}
    assert {r.k: (r.low, r.high) for r in group_medians(rows, ["k"], "v").collect()} == {
        k: (median_low(vs), median_high(vs)) for k, vs in known.items() if vs
    }
