import random

import pytest
from keelson.llm.fingerprints import PrefixHashes, fingerprint, fingerprint_likeness, fingerprint_text, likeness
from pyspark.sql import functions as F


def prose(seed, words=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_spans_and_extensions_equal_plain_comparison():
    rng = random.Random(2)
    a = "".join(rng.choice("ab") for _ in range(60))
    b = a[20:50] + "x" + a[:20]
    one, two = PrefixHashes(a), PrefixHashes(b)
    for i in range(len(a)):
        for j in range(len(b)):
            same = 0
            while i + same < len(a) and j + same < len(b) and a[i + same] == b[j + same]:
                same += 1
            assert one.common_extension(i, two, j) == same


def test_likeness():
    text = prose(1)
    n = len(text)
    half = text[: n - n // 2] + prose(2)[: n // 2]
    assert fingerprint_likeness(fingerprint_text(text), fingerprint_text(half)) == pytest.approx(0.5, abs=0.08)
    assert fingerprint_likeness(fingerprint_text(text), fingerprint_text(prose(3))) == 0
    shifted = "new start " + text[:900] + " inserted " + text[900:]
    assert fingerprint_likeness(fingerprint_text(text), fingerprint_text(shifted)) > 0.85
    longer = text + prose(4, 3000)
    assert fingerprint_likeness(fingerprint_text(text), fingerprint_text(longer)) == pytest.approx(2 * n / (n + len(longer)), abs=0.08)


def test_scattered_edits_cost_long_texts_no_more_than_short_ones():
    for words in (250, 20_000):
        text = prose(6, words)
        edited = "".join(text[i : i + 494] + " other" for i in range(0, len(text), 500))
        assert fingerprint_likeness(fingerprint_text(text), fingerprint_text(edited)) > 0.75


def test_odd_texts(spark):
    texts = [None, "", "a", "short", "x" * 5000, "ab" * 3000, "😀é" * 40, prose(5, 60_000)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    prints = rows.select("id", fingerprint(F.col("text")).alias("f"))
    got = {r.id: r.f for r in prints.collect()}
    assert got[0] == got[1] and len(set(got.values())) == len(texts) - 1
    assert all(len(got[i]) < 1200 for i in range(7)) and len(got[7]) < len(texts[7])
    pairs = prints.crossJoin(prints.withColumnsRenamed({"id": "id2", "f": "f2"})).select("id", "id2", likeness(F.col("f"), F.col("f2")).alias("l")).collect()
    assert all(0 <= r.l <= 1 and (r.l == 1 or got[r.id] != got[r.id2]) for r in pairs)
