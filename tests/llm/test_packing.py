import os
import random

import numpy as np
import pytest
from keelson.llm.packing import Schedule, pack_documents
from keelson.llm.tokens import PieceEncoder
from tokenizers import Tokenizer

SCHEMA = "doc_id long, source string, text string, offset string"
ODD = [
    "plain words here", "  two  spaces   three ", "tab\t x\n y\n\n z \n", "it's we'll 12 345 a1b2", "\x1c a\x1c b \x00 c",
    "été Σ ΑΣ ́x 😀 <|endoftext|> <|startoftext|>", "  a b   c", " ", "", "x" * 5000,
]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    encoder = PieceEncoder(tokenizer_file(name), most_pieces=5)
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    for text in ODD + [" ".join(ODD), "\n".join(ODD)]:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert encoder.encode(None) == b""


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_of_random_texts(name):
    encoder, rng = PieceEncoder(tokenizer_file(name), most_pieces=500), random.Random(1)
    whole = Tokenizer.from_file(tokenizer_file(name))
    whole.encode_special_tokens = True
    signs = "aabBzZéßİŉǅſªº'sStTdmlr  \n\n\t\r.,#1²_-\0\u0301\u0307 ΣςЖ中😀"
    for _ in range(5000):
        text = "".join(rng.choices(signs, k=rng.randint(1, 14)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_schedule_fills_windows_in_proportion():
    totals = [700, 1, 299, 0, 50]
    schedule = Schedule(totals, window_tokens=100)
    places = {}
    for source, total in enumerate(totals):
        for cut in range(0, total, 37):
            for place, start, stop in schedule.runs(source, cut, min(cut + 37, total)):
                places.update({place + i: source for i in range(stop - start)})
    assert sorted(places) == list(range(sum(totals)))
    for window in range(10):
        share = sum(places[p] == 0 for p in range(window * 100, window * 100 + 100))
        assert abs(share - 100 * 700 / 1050) <= len(totals)


def test_packing_is_gapless_and_lossless(spark):
    rows = [(i, ["a", "a", "b", None][i % 4], f"text number {i} " * (i % 50), "x") for i in range(300)]
    rows += [(None, "a", ODD[1], None), (7, "q", None, None), (7, "q", None, None), (2**60 + 1, "b", ODD[5], None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    name = tokenizer_file("word_bpe_49k.json")
    pieces = pack_documents(table, name, sequence_tokens=64, window_tokens=256).collect()
    by_sequence = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    lengths = []
    for sequence in sorted(by_sequence):
        at = 0
        for offset, length in sorted(by_sequence[sequence]):
            assert offset == at
            at += length
        lengths.append(at)
    assert sorted(by_sequence) == list(range(len(lengths))) and set(lengths[:-1]) == {64}
    encoder = PieceEncoder(name)
    want = sorted((r[0] or -1, np.frombuffer(encoder.encode(r[2]), encoder.dtype).tolist() + [2]) for r in rows if r[0] != 7)
    docs = {}
    for p in sorted(pieces, key=lambda p: p.start):
        docs.setdefault(p.doc_id or -1, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    docs[0] = docs.pop(-1) if 0 not in docs else docs[0]
    assert sorted(map(len, docs.values()))[-1] == max(len(w[1]) for w in want)
    assert all(docs[k] == v for k, v in want if k > 0)
    assert docs[7].count(2) >= 3
    assert pack_documents(table.limit(0), name).count() == 0


def test_text_without_spaces_is_not_remembered():
    encoder, rng = PieceEncoder(tokenizer_file("byte_bpe_50k.json")), random.Random(2)
    for _ in range(50):
        encoder.encode("".join(rng.choices("abcdefgh1234", k=20_000)))
    assert sum(map(len, encoder._known)) < 1000
