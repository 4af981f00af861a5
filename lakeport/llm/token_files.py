"""Compressed token files: write a corpus as token ids in id order and read it back.

A file holds independent blocks of ids, then the documents' ids and lengths, then a
checkpoint for each block (its place in the file, and a checksum of its ids), so
any span of documents can be decoded without the blocks before it. Before its footer
comes the frequency of each token id in the whole file, by which the ids are coded.
"""

import io
import struct
import tempfile
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeport.llm import rans
from lakeport.llm.stages import file_system, new_folder
from lakeport.llm.tokens import token_ids

MAGIC = b"LPTOKENS"
FOOTER = struct.Struct("<QQQQ8s")  # documents, ids, blocks, frequencies
CHECKPOINT = np.dtype([("offset", "<u8"), ("words", "<u4"), ("crc32", "<u4")])
# Blocks that are coded at once; bounds the memory of a task.
GROUP = 16
# Texts that are encoded at once; their words take many times their size.
SLICE_BYTES = 8_000_000
# Stands for a missing document id in a file.
NO_ID = -(1 << 63)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``SLICE_BYTES`` of text or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        ends = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        for start, end in zip([0, *ends.tolist()], [*ends.tolist(), len(batch)], strict=True):
            yield batch.slice(start, end - start)


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    """Batches of ``id`` and ``ids`` (little-endian 32-bit token ids) from such of id and text."""
    end = np.array([] if end_id is None else [end_id], "<u4")
    for batch in _slices(batches):
        ids, sizes = token_ids(batch["text"], tokenizer_path)
        ends = np.cumsum(sizes)
        if len(end):
            ids = np.insert(ids, ends, end)
            ends = np.cumsum(sizes + 1)
        offsets = np.concatenate(([0], ends)) * 4
        yield pa.RecordBatch.from_arrays([batch["id"], pa.Array.from_buffers(
            pa.large_binary(), len(batch), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            .cast(pa.binary())], ["id", "ids"])


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int | None) -> DataFrame:
    """``id`` and ``ids`` (little-endian 32-bit token ids) from rows of id and text."""
    return docs.select("id", "text").mapInArrow(
        lambda batches: encoded(batches, tokenizer_path, end_id), "id long, ids binary")


class _Writer:
    """One token file, filled document by document.

    The ids wait in a temporary file until all are counted, so a task holds a few blocks
    of them however long its file gets."""

    def __init__(self, file, waiting):
        self.file, self.waiting = file, waiting
        self.docs, self.sizes, self.counts = [], [], np.zeros(1, np.int64)

    def add(self, docs: np.ndarray, ids: pa.BinaryArray) -> None:
        self.docs.append(docs.astype("<i8"))
        self.sizes.append((pc.binary_length(ids).to_numpy() // 4).astype("<u4"))
        joined = b"".join(ids.to_pylist())
        self.waiting.write(joined)
        found = np.bincount(np.frombuffer(joined, "<u4"), minlength=len(self.counts))
        found[:len(self.counts)] += self.counts
        self.counts = found

    def close(self) -> tuple[int, int]:
        n_ids, offset, checkpoints = int(self.counts.sum()), 0, []
        frequencies = rans.scaled_frequencies(self.counts)
        filler = int(np.argmax(self.counts))
        self.waiting.seek(0)
        while taken := self.waiting.read(4 * GROUP * rans.BLOCK):
            ids = np.frombuffer(taken, "<u4")
            group = np.append(ids, np.full(-len(ids) % rans.BLOCK, filler, "<u4")).reshape(-1, rans.BLOCK)
            for block, (states, words) in zip(group, rans.encode(group, frequencies), strict=True):
                checkpoints.append((offset, len(words), crc32(block.tobytes())))
                offset += self.file.write(states.tobytes() + words.tobytes())
        docs = np.concatenate([np.empty(0, "<i8"), *self.docs])
        self.file.write(docs.tobytes())
        self.file.write(np.concatenate([np.empty(0, "<u4"), *self.sizes]).tobytes())
        self.file.write(np.array(checkpoints, CHECKPOINT).tobytes())
        self.file.write(frequencies.astype("<u4").tobytes())
        self.file.write(FOOTER.pack(len(docs), n_ids, len(checkpoints), len(frequencies), MAGIC))
        return len(docs), n_ids


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int | None = None,
                      bytes_per_file: int = 48_000_000) -> DataFrame:
    """Write rows of ``id`` and ``text`` as token files in ascending id order.

    Each text is closed by ``end_id`` if there is one. Returns a row per file: ``path``,
    ``part`` (its place in the order), ``n_docs`` and ``n_ids``. Texts are sorted first and
    encoded by the task that writes them, so ids are never stored or moved uncoded; a file
    takes about ``bytes_per_file`` of text. Documents without an id come first; those with
    equal ids follow each other. A NULL text is empty.

    The files lie in a new folder under the shared one. A task that runs again writes a
    new file; only files in the returned rows count.
    """
    spark, docs = docs.sparkSession, docs.select("id", "text")
    folder = new_folder(spark, "tokens")
    files, path = file_system(folder)
    files.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/part-{task.partitionId():07d}-{task.taskAttemptId()}"
        files, path = file_system(name)
        with files.open_output_stream(path) as out, tempfile.TemporaryFile() as waiting:
            writer = _Writer(out, waiting)
            for batch in encoded(batches, tokenizer_path, end_id):
                writer.add(pc.fill_null(batch["id"], NO_ID).to_numpy(), batch["ids"])
            n_docs, n_ids = writer.close()
        yield pa.RecordBatch.from_pylist([{"path": name, "part": task.partitionId(), "n_docs": n_docs, "n_ids": n_ids}])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Rows with the same id may fill several files, so their texts' hash helps to share them out.
    return (docs.select(F.col("id").cast("long").alias("id"), "text", F.xxhash64("text").alias("hash"))
            .repartitionByRange(size // bytes_per_file + 1, "id", "hash").sortWithinPartitions("id", "hash")
            .select("id", "text").mapInArrow(write, "path string, part long, n_docs long, n_ids long"))


def read_documents(path: str, first: int, last: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(document id, place of its first id in the file, ids)`` of the documents that
    start at places ``first`` to ``last - 1`` of a token file."""
    files, inner = file_system(path)
    with files.open_input_file(inner) as file:
        size = file.size()
        n_docs, n_ids, n_blocks, n_frequencies, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        tail = n_docs * 12 + n_blocks * CHECKPOINT.itemsize + 4 * n_frequencies
        index = io.BytesIO(file.read_at(tail, size - FOOTER.size - tail))
        docs = np.frombuffer(index.read(8 * n_docs), "<i8")
        ends = np.cumsum(np.frombuffer(index.read(4 * n_docs), "<u4"), dtype=np.int64)
        checkpoints = np.frombuffer(index.read(n_blocks * CHECKPOINT.itemsize), CHECKPOINT)
        frequencies = np.frombuffer(index.read(), "<u4").astype(np.uint64)
        starts = np.append(0, ends)[:-1]
        chosen = np.flatnonzero((starts >= first) & (starts < last))
        held, held_from = np.empty(0, "<u4"), 0
        for k in chosen:
            while held_from + len(held) < ends[k]:
                block = max((held_from + len(held)) // rans.BLOCK, int(starts[k]) // rans.BLOCK)
                held = held[max(0, int(starts[k]) - held_from):]
                held_from = block * rans.BLOCK - len(held)
                held = np.append(held, _blocks(file, checkpoints[block:block + GROUP], frequencies))
            yield int(docs[k]), int(starts[k]), held[starts[k] - held_from:ends[k] - held_from]


def _blocks(file, checkpoints: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    coded = []
    for offset, words, _ in checkpoints.tolist():
        data = file.read_at(8 * rans.LANES + 4 * words, offset)
        coded.append((np.frombuffer(data[:8 * rans.LANES], "<u8"),
                      np.frombuffer(data[8 * rans.LANES:], "<u4")))
    blocks = rans.decode(coded, frequencies)
    for block, checksum in zip(blocks, checkpoints["crc32"], strict=True):
        if crc32(block.tobytes()) != checksum:
            raise ValueError("checksum of a token block does not match")
    return blocks.ravel()


def read_token_files(written: DataFrame, ids_per_task: int = 4_000_000) -> DataFrame:
    """Documents of written token files: ``id``, ``start`` (ids before it in all files)
    and ``ids``. ``written`` has the rows that ``write_token_files`` returned, stored;
    one row per file goes through the driver. Long files are decoded by several tasks.
    """
    files = written.toPandas().sort_values("part")
    files["before"] = files["n_ids"].cumsum() - files["n_ids"]
    spans = [(f.path, f.before, k, k + ids_per_task) for f in files.itertuples()
             for k in range(0, max(1, f.n_ids), ids_per_task)]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for span in batch.itertuples():
                rows = []
                for doc, start, ids in read_documents(span.path, span.first, span.last):
                    rows.append((doc, span.before + start, ids.tobytes()))
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=["id", "start", "ids"])
                        rows = []
                yield pd.DataFrame(rows, columns=["id", "start", "ids"])

    table = written.sparkSession.createDataFrame(
        spans, "path string, before long, first long, last long")
    found = table.repartition(max(1, len(spans))).mapInPandas(read, "id long, start long, ids binary")
    return found.withColumn("id", F.nullif(F.col("id"), F.lit(NO_ID)))
