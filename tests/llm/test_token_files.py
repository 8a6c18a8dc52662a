import os
import tempfile

import numpy as np
from keelson.llm.token_files import read_token_files, write_token_files
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, part string"


def test_files_give_back_every_document_in_order(spark):
    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(i * 7 % 101, f"text {i}\n  with é and 😀 " * (i % 30), "x") for i in range(101)]
    rows += [(None, "no id", None), (500, None, "x"), (501, "", "x"), (501, "", "x"), (2**62 + 1, "a b " * 40_000, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    folder = tempfile.mkdtemp(prefix="token-files-")
    files = write_token_files(table, name, folder)
    got = sorted(read_token_files(files, folder).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(name)
    whole.encode_special_tokens = True
    start = 0
    for row, want in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = whole.encode(want[1] or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (want[0], start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    assert sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".bin")) == 2 * start
    empty = tempfile.mkdtemp(prefix="token-files-")
    assert read_token_files(write_token_files(table.limit(0), name, empty), empty).count() == 0
