"""Token ids in flat binary files, in order of document id.

File ``k`` of a folder is a pair: ``tokens-k.bin`` holds the ids of its documents one after
another as little-endian unsigned integers (16 bits if the vocabulary fits, else 32);
``tokens-k.idx`` holds one 64-bit offset per document plus the end, counted in ids from the
file's start, then the 64-bit document ids. Files are memory-mapped for reading. Where a
file starts in the whole corpus is the sum of the ids in all files before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text import stored
from keelson.llm.tokens import piece_encoder

END_ID = 2
#: Stands for a NULL document id in an index file.
NO_ID = np.iinfo(np.int64).min
READ_IDS = 1 << 22


def _write_files(batches: Iterator[pa.RecordBatch], tokenizer_file: str, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one pair of files from sorted documents. Files appear under their names when whole."""
    store, root = fs.FileSystem.from_uri(folder)
    encoder = piece_encoder(tokenizer_file)
    end = np.array([end_id], encoder.dtype).tobytes()
    name = f"{root}/tokens-{TaskContext.get().partitionId():06d}"
    draft = f"{name}.{uuid.uuid4().hex}"
    sizes, ids = [], []
    batch = next((b for b in batches if b.num_rows), None)
    if batch is None:
        return
    with store.open_output_stream(f"{draft}.bin") as out:
        while batch is not None:
            for text in batch["text"]:
                row = encoder.encode(text.as_py()) + end
                out.write(row)
                sizes.append(len(row) // encoder.dtype.itemsize)
            ids.append(batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False))
            batch = next(batches, None)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<u8")
    with store.open_output_stream(f"{draft}.idx") as out:
        out.write(offsets.tobytes() + np.concatenate(ids).astype("<i8").tobytes())
    for kind in ("bin", "idx"):
        store.move(f"{draft}.{kind}", f"{name}.{kind}")
    row = {"part": TaskContext.get().partitionId(), "width": encoder.dtype.itemsize, "documents": len(sizes), "ids": int(offsets[-1])}
    yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("width", pa.int32()), ("documents", pa.int64()), ("ids", pa.int64())]))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) into files in ``folder``; return the list of files.

    Every document ends with ``end_id``; a NULL text has nothing else. NULL ids come first;
    equal ids are ordered by text. The list has ``part, width, documents, ids`` and
    ``base``, the ids in all files before. All executors must reach ``folder``, which has to
    be new or empty.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dealt = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = dealt.mapInArrow(
        lambda batches: _write_files(batches, tokenizer_file, folder, end_id), "part int, width int, documents long, ids long"
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return stored(files, "token-files").withColumn("base", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _read_file(store: fs.FileSystem, root: str, part: int, width: int, documents: int, base: int) -> Iterator[pa.RecordBatch]:
    index = f"{root}/tokens-{part:06d}.idx"
    offsets = _mapped(store, index, "<u8")[: documents + 1].astype(np.int64)
    doc_ids = _mapped(store, index, "<i8")[documents + 1 :]
    values = _mapped(store, f"{root}/tokens-{part:06d}.bin", f"<u{width}")
    low = 0
    while low < documents:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + READ_IDS, "right")) - 1)
        ids = values[offsets[low] : offsets[high]].astype("<u4").tobytes()
        cuts = (offsets[low : high + 1] - offsets[low]) * 4
        columns = [
            pa.array(doc_ids[low:high], mask=doc_ids[low:high] == NO_ID),
            pa.array(offsets[low:high] + base),
            pa.array(np.diff(offsets[low : high + 1])),
            pa.array([ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
        low = high


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents read back from files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                yield from _read_file(store, root, row["part"], row["width"], row["documents"], row["base"])

    listed = files.select("part", "width", "documents", "base").repartition(max(1, files.count()), "part")  # about a task per file
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
