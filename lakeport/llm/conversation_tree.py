"""The tree of turns that conversations share from their start on.

A node stands for a distinct sequence of first turns. Conversations are laid out in
rows of ``WIDTH`` turn columns, and one ROLLUP over these columns aggregates all their
prefixes together. A longer conversation goes on in further rows, each keyed by the
node that the row before it leads to.
"""

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeport.llm.running import with_running
from lakeport.llm.stages import staged
from lakeport.llm.text_columns import words

WIDTH = 8
TURNS = [f"turn_{k}" for k in range(1, WIDTH + 1)]
#: Conversation ids that are joined to one text before they are hashed.
LISTED = 10_000


def _turn_hash(lane: str, column: str, slot: int) -> Column:
    """Half of the hash of a turn at its place; 0 where there is no turn."""
    place, turn = F.col("block") * WIDTH + slot, F.col(column)["id"]
    mixed = F.xxhash64(place, turn) if lane == "a" else F.xxhash64(turn, place)
    return F.when(F.col(column).isNotNull(), mixed).otherwise(F.lit(0).cast("long"))


def _path(lane: str) -> Column:
    """The turns of a row taken together: a node is known by the XOR of its turns' hashes."""
    total = F.lit(0).cast("long")
    for slot, column in enumerate(TURNS):
        total = total.bitwiseXOR(_turn_hash(lane, column, slot))
    return total


def _laid_out(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows of ``WIDTH`` turns, with the node (a, b) and the words before each row."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    own = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("id"),
        F.size(words(text)).cast("long").alias("words"))
    placed = with_running(own, "conv_id", ["turn", "id"], {"place": (F.lit(1).cast("long"), "sum")})
    placed = placed.select("conv_id", F.col("place") - 1, F.struct("id", "words").alias("turn")).toDF(
        "conv_id", "place", "turn")
    if conversations is not None:
        placed = placed.union(conversations.where("conv_id IS NOT NULL").select(
            "conv_id", F.lit(0).cast("long"), F.lit(None).cast(placed.schema["turn"].dataType)))
    rows = placed.groupBy("conv_id", F.expr(f"place div {WIDTH}").alias("block")).agg(*[
        F.max(F.when(F.col("place") % WIDTH == slot, F.col("turn"))).alias(column)
        for slot, column in enumerate(TURNS)])
    rows = rows.select("*", _path("a").alias("a"), _path("b").alias("b"), _words().alias("words"))
    after = with_running(rows.withColumnsRenamed({"a": "own_a", "b": "own_b", "words": "own_words"}),
                         "conv_id", ["block"], {"a": (F.col("own_a"), "bit_xor"),
                                                "b": (F.col("own_b"), "bit_xor"),
                                                "words": (F.col("own_words"), "sum")})
    return staged(after.select(
        "conv_id", "block", *TURNS, "own_a", "own_b", "own_words",
        F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"),
        (F.col("words") - F.col("own_words")).alias("words")), "conversation_rows")


def _words() -> Column:
    return sum((F.coalesce(F.col(c)["words"], F.lit(0)) for c in TURNS), F.lit(0).cast("long"))


def _nodes(rows: DataFrame, *totals: str) -> DataFrame:
    """One row per node with its key, its parent's key, its depth, the words of the
    turns before its last one, and ``totals`` over its conversations."""
    grouped = rows.sparkSession.sql(f"""
        SELECT block, a, b, words, {", ".join(TURNS)}, {", ".join(totals)},
               {WIDTH} - bit_count(grouping_id()) AS level
        FROM {{rows}} GROUP BY block, a, b, words, ROLLUP ({", ".join(TURNS)})""", rows=rows)
    last = F.coalesce(*[F.when(F.col("level") == k, F.col(c)) for k, c in enumerate(TURNS, 1)])
    # Levels beyond a conversation's end have no turn; level 0 repeats the row before it.
    real = grouped.withColumn("last", last).where("last IS NOT NULL OR (block = 0 AND level = 0)")
    lanes = {"a": F.col("a").bitwiseXOR(_path("a")), "b": F.col("b").bitwiseXOR(_path("b"))}
    ends = {lane: sum((F.when(F.col("level") == k, _turn_hash(lane, c, k - 1)).otherwise(F.lit(0))
                       for k, c in enumerate(TURNS, 1)), F.lit(0).cast("long")) for lane in "ab"}
    return real.select(
        F.struct(*[value.alias(lane) for lane, value in lanes.items()]).alias("node"),
        F.when(F.col("last").isNotNull(), F.struct(*[
            value.bitwiseXOR(ends[lane]).alias(lane) for lane, value in lanes.items()])).alias("parent"),
        (F.col("block") * WIDTH + F.col("level")).alias("depth"),
        (F.col("words") + _words() - F.coalesce(F.col("last")["words"], F.lit(0))).alias("words_before"),
        *[F.col(total.rsplit(" AS ", 1)[1]) for total in totals])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations, and the node at which each conversation ends.

    ``turns`` has the columns conv_id, turn, role and text; others play no part. Turns
    follow by ``turn``, NULL first, equal ones in a fixed order; repeated rows are
    repeated turns. A NULL role or text is empty. Turns without a conv_id belong to no
    conversation and are left out. ``conversations`` may list further ids (conv_id, once
    or more) that have no turns: they end at the root, which exists if there is any.

    Nodes: ``node`` (its key), ``conv_id`` (the smallest conversation through it),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes at or below it) and ``saved_words``: the words at or below it that needn't be
    read again when each node is read once. Ends: ``conv_id`` and ``node``.
    """
    rows = _laid_out(turns, conversations)
    first = staged(_nodes(rows, "min(conv_id) AS conv_id"), "nodes")
    children = staged(first.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
                      .agg(F.count("*").alias("n_children")), "children")
    # The smallest conversation through a node brings it: each brings its last nodes, and
    # shares the words before them. A childless node is a leaf of the one that brings it.
    brought = first.join(children, "node", "left").groupBy("conv_id").agg(
        F.min(F.struct("depth", "words_before")).alias("fork"),
        F.max(F.col("n_children").isNull().cast("int")).alias("leaf"))
    ends = rows.groupBy("conv_id").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"),
                                       F.sum("own_words").alias("own_words"))
    ends = staged(ends.join(brought, "conv_id", "left").select(
        "conv_id", F.struct("a", "b").alias("node"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce(F.col("fork")["words_before"], "own_words").alias("shared")), "ends")
    nodes = _nodes(rows.join(ends.select("conv_id", "leaf", "shared"), "conv_id"),
                   "min(struct(conv_id, shared)) AS first", "count(*) AS n_convs",
                   "sum(leaf) AS n_leaves", "sum(shared) AS shared")
    parents = first.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("first")["shared"] - (F.col("n_convs") - 1) * F.col("words_before")
    nodes = nodes.join(parents, "parent", "left").join(children, "node", "left").select(
        "node", F.col("first")["conv_id"].alias("conv_id"), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        saved.alias("saved_words"))
    return nodes, ends.select("conv_id", "node")


def listed_digests(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its conversation ids in rising order, joined by commas.

    Ids are joined in pieces of ``LISTED``; a node's pieces pass through one hash in order.
    """
    ranked = with_running(ends, "node", ["conv_id"], {"rank": (F.lit(1).cast("long"), "sum")})
    pieces = ranked.groupBy("node", F.expr(f"(rank - 1) div {LISTED}").alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")),
                     ",").alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if now == (a, b):
                    digest.update(b",")
                else:
                    done += [] if now is None else [(*now, digest.hexdigest())]
                    now, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if now is not None:
            yield pd.DataFrame([(*now, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    return (pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b")
            .sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
            .mapInPandas(hashed, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))
