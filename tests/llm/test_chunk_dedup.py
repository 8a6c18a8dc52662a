import random

from keelson.llm.chunk_dedup import GEAR, chunk_bounds, dedup_passages, delete_passages, passage_spans

SCHEMA = "doc_id long, text string, chunks string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 8))) for _ in range(words))


def test_cuts_follow_the_rolling_hash():
    data = prose(1, 300).encode()
    bounds, last, rolled = [0], 0, 0
    for i, byte in enumerate(data[:-1]):
        rolled = (rolled * 2 + int(GEAR[byte])) % 2**32
        if rolled >> 28 == 0 and i + 1 - last >= 16 and data[i + 1] & 0xC0 != 0x80:
            last = i + 1
            bounds.append(last)
    assert chunk_bounds(data) == [*bounds, len(data)]
    assert [data[a:b].decode() for a, b in zip(bounds, [*bounds[1:], len(data)])]


def test_shared_passages_go_from_later_documents(spark):
    passages = [prose(100 + i, 55) for i in range(30)]
    rows = []
    for i, passage in enumerate(passages):
        rows += [(3 * i + k, f"{prose(1000 + 3 * i + k, 80)} {passage} {prose(5000 + 3 * i + k, 40 + k)}", "x") for k in range(3)]
    rows += [(900, prose(9, 300), "x"), (901, rows[0][1], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    out = {r.doc_id: r for r in dedup_passages(table).collect()}
    texts = {r[0]: r[1] for r in rows}
    for i, passage in enumerate(passages):
        assert out[3 * i].text == texts[3 * i] and not out[3 * i].deleted
        for k in (1, 2):
            row = out[3 * i + k]
            assert passage not in row.text and len(row.deleted) == 1
            assert texts[3 * i + k][row.deleted[0].start : row.deleted[0].end].strip() in passage
            assert len(row.text) + row.deleted[0].end - row.deleted[0].start == len(texts[3 * i + k])
    assert out[900].text == texts[900] and out[901].text == ""


def test_passages_without_spaces_go(spark):
    rng = random.Random(3)
    passage, *others = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200)) for _ in range(5))
    texts = [others[0] + passage + others[1], others[2] + passage + others[3]]
    first, second = dedup_passages(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert first.text == texts[0] and len(second.deleted) == 1
    start, end = second.deleted[0]
    assert texts[1][start:end] in passage and end - start > 150
    assert second.text == texts[1][:start] + texts[1][end:]


def test_odd_rows(spark):
    text = prose(7, 100)
    rows = [(None, text, None), (1, text, None), (1, text, None), (2, None, None), (3, "", None), (4, "z" * 100_000, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    out = dedup_passages(table)
    assert out.columns == ["doc_id", "text", "chunks", "deleted"]
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    assert got == sorted([(None, text), (1, ""), (1, ""), (2, None), (3, ""), (4, "z" * 100_000)], key=str)
    assert dedup_passages(table.limit(0)).count() == 0


def test_text_of_known_phrases_stays(spark):
    """Each phrase occurred earlier, but in another document."""
    phrases = [prose(200 + i, 16) for i in range(12)]
    rows = [(i, f"{prose(600 + i, 50)} {phrase} {prose(800 + i, 50)}", None) for i, phrase in enumerate(phrases)]
    assert max(map(len, phrases)) < 115
    rows.append((50, " ".join(phrases), None))
    assert dedup_passages(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 50").first().text == rows[-1][1]


def plain_dedup(texts, min_bytes):
    """Documents in order, compared passage by passage with all before them."""
    known, out = set(), []
    for text in texts:
        data = text.encode()
        spans = list(zip(*passage_spans(chunk_bounds(data), min_bytes)))
        gone = []
        for a, b in sorted(spans):
            (gone.append((a, b)) if data[a:b] in known else known.add(data[a:b]))
        out.append(delete_passages(text, gone)[0])
    return out


def test_equals_a_plain_pass(spark):
    rng = random.Random(5)
    parts = [prose(i, 30) for i in range(25)]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 5))) + prose(900 + i, 9) for i in range(60)]
    got = dedup_passages(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [r.text for r in got] == plain_dedup(texts, 120)
