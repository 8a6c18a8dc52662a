from collections import Counter

import numpy as np
import pytest
from keelson.llm.jobs import mixing_job
from keelson.llm.mixing import mix_sources, plan_mix, shard_quotas, source_targets

SCHEMA = "doc_id long, source string, text string, size string"


def test_targets_reshare_what_small_sources_cannot_give():
    assert source_targets([100, 100, 100], [3, 1, 2]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert source_targets([1000, 10, 0], [3, 1, 2]) == pytest.approx([1495, 20, 0])
    assert source_targets([0, 0], [3, 1]) == [0, 0]
    assert source_targets([], []) == []


def test_tree_deals_every_block_once():
    quotas = np.array([50, 0, 7, 1000])
    whole = list(shard_quotas(quotas, 7, range(0, 7)))
    assert (sum(n for _, _, n in whole) == quotas).all()
    for source in range(4):
        ranges = [range(f[source], f[source] + n[source]) for _, f, n in whole]
        assert sorted(b for r in ranges for b in r) == list(range(quotas[source]))
    alone = [next(shard_quotas(quotas, 7, range(i, i + 1))) for i in range(7)]
    assert all((a[2] == b[2]).all() for a, b in zip(whole, alone))


def test_plan_and_mix(spark):
    rows = [(i, ["a", "b", None, "c"][i % 4], "w " * (1 + i % 9), "x") for i in range(400)]
    rows += [(1000, "a", None, "x"), (1001, "z", "", None), (None, "b", "n n n", None), (5, "b", "w " * 6, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    options = {"block_words": 20, "shard_words": 300}
    plan = plan_mix(table, **options).collect()
    again = plan_mix(table.repartition(5), **options).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    taken, target = Counter(), {}
    for r in plan:
        assert len(r.draws) <= 2
        taken[r.source_size, r.target] += r.size * len(r.draws) * (2 if r.doc_id == 5 else 1)
        target[r.source_size, r.target] = r.target
    assert all(abs(taken[k] - t) <= 12 for k, t in target.items())
    places = [(d.shard, d.place) for r in plan for d in r.draws]
    assert len(set(places)) == len(places) and len({s for s, _ in places}) > 3
    mixed = mix_sources(table, **options)
    assert mixed.columns == table.columns
    want = Counter()
    for r in plan:
        want[r.doc_id] += len(r.draws) * (2 if r.doc_id == 5 else 1)
    assert Counter(r.doc_id for r in mixed.collect()) == +want
    assert plan_mix(table.limit(0)).count() == 0 and mix_sources(table.limit(0)).count() == 0


def test_repeated_rows_are_listed_as_often_as_they_occur(spark, tmp_path):
    rows = [(1, "a", "one two three")] * 3 + [(2, "a", None), (2, "a", None), (3, None, "four five")]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = mixing_job(spark, str(tmp_path)).select("doc_id", "size").collect()
    assert sorted(map(tuple, got)) == [(1, 3)] * 3 + [(2, 0)] * 2 + [(3, 2)]
