"""Best-fit packing of token sequences under several capacities at once.

A piece is a vector: its tokens, one document, and its attention cost (tokens
squared). All three follow from its length, so the plan is made once on the
numbers of pieces per length, which stay small for any corpus, and then every
piece looks up its place in it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeport.llm.stages import staged

# Pieces of one length are numbered in groups of about so many rows.
GROUP_ROWS = 100_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention], float)


def plan_bins(counts: np.ndarray, capacity: Capacity, rule: str = "norm") -> pd.DataFrame:
    """Pack ``counts[length]`` pieces of each length, longest first.

    Every piece goes to an open bin that it fits under all three capacities:
    with ``rule`` "dot" to the one whose residual capacities have the largest
    product with the piece, each dimension weighted by its share of demand; with
    "norm" to the one that keeps the smallest weighted residual. Bins with equal
    contents are planned as one entry with a multiplicity.

    Returns rows ``length``, ``first_rank``, ``n``, ``first_bin``, ``offset``:
    pieces first_rank to first_rank + n - 1 of that length go to consecutive bins.
    """
    limits = capacity.vector()
    lengths = np.flatnonzero(counts)[::-1]
    pieces = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / limits
    if len(lengths) and (pieces > 1).any():
        raise ValueError("a piece is larger than a sequence")
    demand = counts[lengths] @ pieces if len(lengths) else np.ones(3)
    weights = demand / max(demand.sum(), 1e-300)
    # Kinds of open bins: residual capacities, number of bins, contents.
    residual, number = np.empty((1024, 3)), np.zeros(1024, np.int64)
    contents: list[tuple[int, ...]] = []

    def add(left: np.ndarray, n: int, inside: tuple[int, ...]) -> None:
        nonlocal residual, number
        if len(contents) == len(number):
            residual, number = np.concatenate([residual, residual]), np.append(number, 0 * number)
        residual[len(contents)], number[len(contents)] = left, n
        contents.append(inside)

    for length, piece in zip(lengths.tolist(), pieces, strict=True):
        waiting = int(counts[length])
        while waiting:
            known = len(contents)
            left = residual[:known] - piece
            fits = np.flatnonzero((number[:known] > 0) & (left >= -1e-12).all(1))
            if not len(fits):
                # New bins take as many such pieces each as fit.
                each = min(waiting, int((1 / piece).min() + 1e-9))
                bins = waiting // each
                add(1 - piece * each, bins, (length,) * each)
                waiting -= bins * each
                continue
            if rule == "dot":
                best = fits[np.argmax(residual[fits] @ (weights * piece))]
            else:
                best = fits[np.argmin((left[fits] ** 2) @ weights)]
            each = max(1, min(waiting // int(number[best]), int((residual[best] / piece).min() + 1e-9)))
            bins = min(waiting, int(number[best]))
            number[best] -= bins
            add(residual[best] - piece * each, bins, contents[best] + (length,) * each)
            waiting -= bins * each

    rows, first_bin, ranks = [], 0, dict.fromkeys(lengths.tolist(), 0)
    for bins, inside in zip(number.tolist(), contents):
        if bins:
            offset = 0
            for length in inside:
                rows.append((length, ranks[length], bins, first_bin, offset))
                ranks[length] += bins
                offset += length
            first_bin += bins
    return pd.DataFrame(rows, columns=["length", "first_rank", "n", "first_bin", "offset"])


def pack(pieces: DataFrame, key: list[str], capacity: Capacity | None = None,
         rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` in tokens.

    ``key`` names columns that tell rows apart; rows equal in all of them still
    get places of their own. Sequences are filled without gaps from offset 0.
    Rows of length 0 take no place: sequence and offset are NULL, as for a NULL
    length. Columns named ``sequence_id`` and ``offset`` are replaced. ``pieces`` is read
    more than once, so pass a stored table; wide rows are better joined to their places
    afterwards, as ``packed_documents`` does.
    """
    capacity, pieces = capacity or Capacity(), pieces.drop("sequence_id", "offset")
    groups = (pieces.where("length > 0").groupBy(F.col("length").cast("long").alias("length"))
              .count().toPandas())
    counts = np.zeros(capacity.tokens + 1, np.int64)
    if len(groups) and groups["length"].max() > capacity.tokens:
        raise ValueError("a piece is larger than a sequence")
    counts[groups["length"]] = groups["count"]
    plan = plan_bins(counts, capacity, rule)
    runs = {length: [run[c].to_numpy() for c in ("first_rank", "first_bin", "offset")]
            for length, run in plan.groupby("length")}

    n_groups = int(counts.max()) // GROUP_ROWS + 1
    numbered = pieces.select(F.struct("*").alias("piece"), "length",
                             F.pmod(F.xxhash64(*key), F.lit(n_groups)).alias("group"))
    sizes = numbered.where("length > 0").groupBy("length", "group").count()
    before = sizes.select("length", "group", (F.sum("count").over(
        Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before"))
    ranked = (numbered.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "group").orderBy(*[F.col("piece")[c] for c in key])) - 1)
        .join(before, ["length", "group"], "left"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.full((len(length), 2), -1, np.int64)
        for value, rows in length.groupby(length).indices.items():
            if value in runs:
                first_rank, first_bin, offset = runs[value]
                number = rank.to_numpy()[rows].astype(np.int64)
                run = np.searchsorted(first_rank, number, "right") - 1
                out[rows, 0] = first_bin[run] + number - first_rank[run]
                out[rows, 1] = offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.select("piece", "length", place(
        "length", F.col("rank") + F.coalesce("before", F.lit(0))).alias("place"))
    return placed.select("piece.*", *[F.when(F.col("length") > 0, F.col("place")[c]).alias(c)
                                      for c in ("sequence_id", "offset")])


def cut(tokens: DataFrame, most: int) -> DataFrame:
    """Pieces of at most ``most`` ids from rows of ``id`` and ``ids``.

    Only longer documents are cut, the first piece taking what is left over, so
    all others are full. Adds ``piece`` (from 0), ``start`` and ``length``.
    """
    size = F.length("ids") / 4
    full = F.greatest(F.ceil(size / most).cast("int") - 1, F.lit(0))
    return (tokens.withColumn("_lead", size.cast("int") - full * most)
            .select("*", F.explode(F.sequence(F.lit(0), full)).alias("piece"))
            .withColumn("start", F.when(F.col("piece") == 0, 0).otherwise(
                F.col("_lead") + (F.col("piece") - 1) * most).cast("long"))
            .withColumn("length", F.when(F.col("piece") == 0, F.col("_lead"))
                        .otherwise(most).cast("long"))
            .select("id", "piece", "start", "length",
                    F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids")))


def packed_documents(tokens: DataFrame, capacity: Capacity | None = None) -> DataFrame:
    """Cut tokenized documents (``id``, ``ids``) and pack all pieces.

    Returns ``id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.
    """
    capacity = capacity or Capacity()
    pieces = staged(cut(tokens, capacity.tokens).withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("row", "length"), ["row"], capacity).drop("length")
    return pieces.join(places, "row").drop("row")
