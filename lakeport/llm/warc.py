"""Web archive files (WARC) with per-record Zstandard frames and a shared dictionary.

Each file opens with a skippable frame that holds the dictionary; every record is
a frame of its own, so one record can be read without the others.
"""

import base64
import hashlib
import io
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeport.llm.stages import file_system, new_folder

DICTIONARY_FRAME = 0x184D2A5D
HEAD = "<II"
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes | None, digest: str, size: int,
           refers_to: int | None) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given.

    The HTTP header tells the full payload's length in both.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Fields of a record: page_id, url, record_type, refers_to, payload_digest,
    payload_bytes (of the full payload) and payload (None for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n")
                if line.startswith(b"Content-Length:"))
    number = lambda uri: int(uri.removeprefix("<urn:page:").removesuffix(">"))
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": size, "payload": None if revisit else payload}


def build_dictionary(pages: DataFrame, records: int = 1000, record_bytes: int = 16_384,
                     size: int = 65_536) -> bytes:
    """A Zstandard dictionary from the first ``record_bytes`` of ``records`` pages chosen
    by hash. Empty if there are too few pages to learn from."""
    chosen = (pages.select("page_id", "url", F.substring("html", 1, record_bytes).alias("html"))
              .where("html <> ''").orderBy(F.xxhash64("page_id"), "page_id").limit(records))
    samples = [record(p.page_id or 0, p.url, (html := p.html.encode("utf-8", "surrogatepass")),
                      payload_digest(html), len(html), None) for p in chosen.collect()]
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, smallest_revisit: int = 0) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` (NULL: empty).

    Of the pages with equal payloads of at least ``smallest_revisit`` bytes the one
    with the largest id is written in full and the others refer to it. Returns
    ``path`` and ``records`` of each file, to be stored: writing happens when it is
    read. Rows without an id are not archived. ``pages`` is read more than once.
    """
    folder = new_folder(pages.sparkSession, "archives")
    files, path = file_system(folder)
    files.create_dir(path)
    dictionary = build_dictionary(pages)
    pages = pages.where("page_id is not null").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("size", F.length("payload"))
    # The largest id is folded before the shuffle, and only groups of several
    # pages are looked up, so a payload that very many pages share is no hot spot.
    groups = (pages.where(F.col("size") >= smallest_revisit).groupBy("digest", "size")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    revisits = (pages.select("page_id", "digest", "size").join(groups, ["digest", "size"])
                .where("page_id <> original").distinct())
    # An id may come again with another payload, so it alone doesn't tell a revisit.
    marked = pages.join(revisits, ["page_id", "digest", "size"], "left").withColumn(
        "payload", F.when(F.col("original").isNull(), F.col("payload")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        name = f"{folder}/part-{task.partitionId():07d}-{task.taskAttemptId()}.warc.zst"
        files, path = file_system(name)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer, written = zstandard.ZstdCompressor(level=3, dict_data=shared), 0
        with files.open_output_stream(path) as out:
            out.write(struct.pack(HEAD, DICTIONARY_FRAME, len(dictionary)) + dictionary)
            for batch in batches:
                for page in batch.itertuples():
                    original = None if pd.isna(page.original) else int(page.original)
                    digest = base64.b32encode(bytes.fromhex(page.digest)).decode()
                    out.write(packer.compress(record(
                        page.page_id, page.url, page.payload, digest, page.size, original)))
                written += len(batch)
        yield pd.DataFrame({"path": [name], "records": [written]})

    # As text, so that ids beyond 2^53 pass through pandas unchanged beside NULLs.
    return marked.withColumn("original", F.col("original").cast("string")).mapInPandas(
        write, "path string, records long")


def read_records(path: str) -> Iterator[dict]:
    """All records of an archive file, one after the other."""
    files, inner = file_system(path)
    with files.open_input_stream(inner) as file:
        kind, size = struct.unpack(HEAD, file.read(struct.calcsize(HEAD)))
        if kind != DICTIONARY_FRAME:
            raise ValueError(f"{path} has no dictionary frame")
        dictionary = file.read(size)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpacker, left = zstandard.ZstdDecompressor(dict_data=shared), b""
        while left or (left := file.read(1 << 20)):
            frame, out = unpacker.decompressobj(), io.BytesIO()
            while not frame.eof:
                if not left and not (left := file.read(1 << 20)):
                    raise ValueError(f"{path} ends within a record")
                out.write(frame.decompress(left))
                left = frame.unused_data if frame.eof else b""
            yield parse(out.getvalue())


def read_archives(written: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Records of archive files from their ``path`` column; ``columns`` of ``parse``."""
    types = {"page_id": "long", "url": "string", "record_type": "string", "refers_to": "long",
             "payload_digest": "string", "payload_bytes": "long", "payload": "binary"}
    columns = columns or list(types)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows = []
                for entry in read_records(path):
                    rows.append(entry)
                    if len(rows) == 500:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame({c: pd.Series([r[c] for r in rows], dtype="Int64" if types[c] == "long"
                                          else object) for c in columns})

    n_files = written.count()
    return written.select("path").repartition(max(1, n_files)).mapInPandas(
        read, ", ".join(f"{c} {types[c]}" for c in columns))
