"""The tree of shared turns against one built from all prefixes."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from lakeport.llm import conversation_tree
from lakeport.llm.running import with_running
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(turns, more=()):
    """(smallest conversation, depth, parent's, conversations, children, leaves, saved words,
    digest of the conversations that end there) of all nodes."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own[c])) for c in [*own, *more]}
    through = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            through[path[:depth]].append(conv)
    children = Counter(node[:-1] for node in through if node)
    leaves, saved = Counter(), Counter()
    for node, convs in through.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * n_words
    ends = lambda node: ",".join(str(c) for c in sorted(through[node]) if paths[c] == node)
    return Counter((min(convs), len(node), min(through[node[:-1]]) if node else None, len(convs),
                    children[node], leaves[node], saved[node],
                    hashlib.sha256(ends(node).encode()).hexdigest())
                   for node, convs in through.items())


def found(turns, more=None):
    nodes, ends = conversation_tree.prefix_tree(turns, more)
    return Counter(tuple(r) for r in nodes.join(
        conversation_tree.listed_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).collect())


def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch):
    """Made-up chats that branch at random, some of them far longer than one row of turns."""
    monkeypatch.setattr(conversation_tree, "LISTED", 3)
    rng, chats = random.Random(5), [[]]
    for _ in range(150):
        chat = rng.choice(chats)
        chat = chat[:rng.randrange(len(chat) + 1)]
        chats.append(chat + [(rng.choice(["user", "assistant", None]), rng.choice([None, "", "a", "a  b\tc", "ä b"]))
                             for _ in range(rng.choice([0, 1, 2, 3, 8, 20]))])
    chats += [chats[-1]] * 20
    turns = [(conv, None if k == 0 else k, *turn) for conv, chat in enumerate(chats) for k, turn in enumerate(chat)]
    turns += turns[-3:]
    rng.shuffle(turns)
    ids = spark.range(len(chats)).withColumnRenamed("id", "conv_id")
    assert found(spark.createDataFrame(turns, SCHEMA), ids.union(ids)) == expected(turns, range(len(chats)))


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not found(empty)
    lost = spark.createDataFrame([(None, 1, "user", "x")], SCHEMA)
    assert not found(lost)
    assert found(lost, spark.range(4, 6).toDF("conv_id")) == expected([], [4, 5])
    extra = spark.createDataFrame([(7, 1, "user", "made up", 1, "x")], f"{SCHEMA}, node int, block string")
    assert found(extra) == expected([(7, 1, "user", "made up")])


def test_running_totals_over_split_groups(spark):
    rows = [(k % 3 or None, k) for k in range(300)] + [(5, k) for k in range(2000)]
    df = spark.createDataFrame(rows, "g int, k int").repartition(7)
    got = with_running(df, "g", ["k"], {"n": (F.lit(1), "sum"), "x": (F.col("k"), "bit_xor")}).collect()
    assert len(got) == len(rows)
    for r in got:
        before = [k for g, k in rows if g == r.g and k <= r.k]
        value = 0
        for k in before:
            value ^= k
        assert (r.n, r.x) == (len(before), value)
