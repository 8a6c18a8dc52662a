from collections import Counter, defaultdict

from keelson.llm.sharding import balance_shards

SCHEMA = "doc_id long, text string, host string, slot string"


def check_even(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_linked_documents_stay_together(spark):
    texts = [f"t{i % 150}" for i in range(600)] + ["common"] * 500 + [None] * 20 + [f"own {i}" for i in range(380)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], SCHEMA).repartition(6)
    rows = balance_shards(docs, ["text"], 12).collect()
    check_even(rows, 12)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    homes = defaultdict(set)
    for r in rows:
        homes[r.text].add(r.shard)
    assert len(homes["common"]) <= 6  # it would fill four
    assert sum(len(homes[f"t{i}"]) > 1 for i in range(150)) <= 3


def test_two_kinds_of_links(spark):
    docs = [(i, f"t{i // 2}", f"h{i // 10}", "") for i in range(400)]
    rows = balance_shards(spark.createDataFrame(docs, SCHEMA), ["text", "host"], 5).collect()
    check_even(rows, 5)
    hosts = Counter(len({r.shard for r in rows if r.host == f"h{h}"}) for h in range(40))
    assert hosts[1] >= 30


def test_repeated_rows_and_empty_table(spark):
    rows = balance_shards(spark.createDataFrame([(1, "a", None, "")] * 7 + [(None, None, None, None)] * 2, SCHEMA), ["text"], 4).collect()
    check_even(rows, 4)
    assert Counter(r.doc_id for r in rows) == {1: 7, None: 2}
    assert balance_shards(spark.createDataFrame([], SCHEMA), ["text"], 4).collect() == []
