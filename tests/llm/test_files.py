"""Round trips through token files, web archives, sequences and shards."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeport.llm import packing, sharding, token_files, warc
from lakeport.llm.stages import staged
from lakeport.llm.tokens import default_tokenizer

TEXTS = ["", None, "a", "Hello  world\n\n new\tline ", "<|endoftext|> is text", "é ß 漢字 🙂", "x" * 5000,
         "one two three " * 3000, "a", "trailing \r\n"]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")


@pytest.fixture(scope="module")
def tokens(docs):
    return staged(token_files.tokenized(docs, default_tokenizer(), end_id=2), "tokens")


def test_token_files_give_back_all_ids(docs, expected):
    written = staged(token_files.write_token_files(
        docs, default_tokenizer(), end_id=2, bytes_per_file=9000), "files")
    rows = sorted(token_files.read_token_files(written, ids_per_task=2000).collect(), key=lambda r: r.id)
    start = 0
    for row in rows:
        assert row.start == start
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.id]
        start += len(expected[row.id])
    assert len(rows) == len(TEXTS)


def test_token_files_keep_missing_and_repeated_ids(spark):
    rows = [(None, "no id"), (3, "b"), (3, "a"), (3, "b"), (-5, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "id int, text string")
    write = lambda d: staged(token_files.write_token_files(d, default_tokenizer(), end_id=2), "files")
    got = sorted(token_files.read_token_files(write(docs)).collect(), key=lambda r: r.start)
    assert [r.id for r in got] == [None, None, -5, 3, 3, 3]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    decoded = [tokenizer.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist()) for r in got]
    assert decoded[:3] == ["no id", "no id", ""] and sorted(decoded[3:]) == ["a", "b", "b"]
    assert token_files.read_token_files(write(docs.limit(0))).count() == 0


def test_token_files_count_every_document(spark):
    """A word that fills one of many documents gets a short code."""
    docs = spark.range(20_000).selectExpr("id", "if(id = 7, repeat(' rare', 1000000), 'common') AS text")
    file, = staged(token_files.write_token_files(docs, default_tokenizer()), "files").collect()
    assert file.n_docs == 20_000 and file.n_ids >= 1_000_000
    assert os.path.getsize(file.path.removeprefix("file:")) < 1_000_000


def test_packing_keeps_other_columns_and_holds_all_limits(spark):
    rows = [(k, 1 + k % 40, "x", 7) for k in range(500)] + [(500, 0, None, 7), (501, None, "y", 7), (3, 4, "x", 7)]
    pieces = staged(spark.createDataFrame(rows, "id long, length long, `group` string, offset int"), "rows")
    limit = packing.Capacity(100, 5, 2500)
    got = packing.pack(pieces, ["id"], limit).collect()
    assert sorted((r.id, r.length or 0, r["group"] or "") for r in got) == sorted((i, n or 0, g or "") for i, n, g, _ in rows)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    assert sorted(places.pop(None), key=str) == [(None, 0), (None, None)]
    for spans in places.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]]
        assert ends[-1] <= 100 and len(spans) <= 5 and sum(length ** 2 for _, length in spans) <= 2500
    assert packing.pack(pieces.limit(0), ["id"]).count() == 0


def test_packed_sequences_are_full_and_gapless(tokens, expected):
    rows = packing.packed_documents(tokens, packing.Capacity(100, 100, 100 ** 2)).collect()
    places, pieces = defaultdict(list), defaultdict(dict)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 100
    assert {i: sum((p[k] for k in sorted(p)), []) for i, p in pieces.items()} == expected
    assert len(places) <= -(-sum(map(len, expected.values())) // 100) + 1


def test_archives_give_back_all_pages(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 70_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i}" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.read_archives(staged(warc.write_archives(pages), "archives")).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {0: 5, 1: 2, 2: None, 3: 5, 4: None, 5: None}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == warc.payload_digest(data)
        assert rows[i].refers_to is not None or bytes(rows[i].payload) == data


def test_archives_keep_all_payloads_of_a_repeated_page(spark):
    rows = [(5, "A"), (5, "B"), (9, "A"), (6, "C"), (6, "D"), (7, "C"), (8, "D")]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    got = warc.read_archives(staged(warc.write_archives(pages), "archives")).collect()
    digest = {h: warc.payload_digest(h.encode()) for _, h in rows}
    wanted = [(5, "A", 9), (5, "B", None), (9, "A", None), (6, "C", 7), (6, "D", 8), (7, "C", None), (8, "D", None)]
    assert (sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in got)
            == sorted((i, digest[h], original or 0) for i, h, original in wanted))
    assert {bytes(r.payload) for r in got if r.refers_to is None} == {b"A", b"B", b"C", b"D"}


def test_shards_have_exact_sizes(spark):
    df = staged(spark.range(1003).selectExpr("id", "id as shard"), "rows")
    rows = sharding.shuffle_into_shards(df, 10).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(r.id for r in rows) == list(range(1003))
    assert sorted(map(len, slots.values())) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(df.limit(0), 10).count() == 0
