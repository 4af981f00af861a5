"""Near duplicates against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from lakeport.llm import set_join


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def components(texts, n, part):
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = {i: shingles(t, n) for i, t in texts.items()}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= part * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def corpus():
    """Words drawn at random, with chains of edited copies, repeats and odd rows."""
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(400)}"
    texts = [None, "", " \n ", "one", "One", "one two"]
    for size in (5, 12, 40, 150):
        for _ in range(4):
            now = [word() for _ in range(size)]
            for _ in range(15):
                now = list(now)
                now[rng.randrange(size)] = word()
                texts.append(" ".join(now))
    return dict(enumerate(texts + texts[-20:]))


def test_groups_equal_those_of_all_pairs(spark):
    texts = corpus()
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, node int")
    for n, part in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(
            df, shingle_words=n, part=part).collect()}
        assert got == components(texts, n, part)


def test_dense_group_around_the_threshold(spark):
    """Copies of one text with a few words changed: some pairs are just similar enough,
    most just not. Others have only a long passage in common."""
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    first, texts = [word() for _ in range(150)], []
    for _ in range(160):
        copy = list(first)
        for place in rng.sample(range(150), rng.choice((1, 2, 3, 3, 4, 5))):
            copy[place] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(first[:100] + [word() for _ in range(rng.randrange(12, 40))]) for _ in range(100)]
    texts = dict(enumerate(texts))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(
        df, shingle_words=3, part=90).collect()}
    assert got == components(texts, 3, 90)


def test_a_dense_group_is_connected_without_listing_its_pairs(spark, monkeypatch):
    """Copies that differ from each other by about as much as the threshold allows, compared in several blocks."""
    rng, n = random.Random(3), 300
    word = lambda: f"w{rng.randrange(10 ** 6)}"
    first, texts = [word() for _ in range(150)], {}
    for k in range(n):
        copy = list(first)
        for place in rng.sample(range(150), rng.choice((2, 3, 4, 5))):
            copy[place] = word()
        texts[k] = " ".join(copy)
    staged, rows = set_join.staged, []

    def counted(df, name):
        out = staged(df, name)
        if name == "candidates":
            rows.append(out.where("key is null").count())
        return out

    monkeypatch.setattr(set_join, "staged", counted)
    monkeypatch.setattr(set_join, "BLOCK", 10_000, raising=False)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_documents(df).collect()}
    assert got == components(texts, 5, 80)
    assert len(rows) > 1 and max(rows[1:]) < 8 * n  # each of 8 tasks connects n sets at most


def test_low_thresholds_are_refused():
    with pytest.raises(ValueError):
        set_join.Threshold(49, 100)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, None), (3, None), (None, "x")]
    kept = set_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text or "" for r in kept.collect()) == ["", "", "a b c d e f", "x"]
    assert set_join.without_near_duplicates(kept.limit(0)).count() == 0
