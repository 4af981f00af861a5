"""Uniform random distribution of rows to shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, as a
matrix of hypergeometric counts whose columns add up to the shard sizes. Each
partition then deals out its own rows at random by its line of the matrix, and
each shard shuffles what it received. All orders of all rows are equally likely.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard that are shuffled together; larger shards work in several groups.
GROUP_ROWS = 100_000
NUMPY_LIMIT = 10 ** 9


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good ones among ``draws`` taken without replacement, for populations of any size.

    Numpy stops at 10^9. Beyond it every item gets a uniform number; those below
    draws/population are taken, and the few too many or too few are drawn again.
    """
    if draws == 0 or good == 0:
        return 0
    if max(good, bad) < NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    share = draws / (good + bad)
    got, other = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
    surplus = got + other - draws
    if surplus >= 0:
        return got - hypergeometric(rng, got, other, surplus)
    return got + hypergeometric(rng, good - got, bad - other, -surplus)


def matrix_line(partition: int, ends: np.ndarray, shard_sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that a partition sends to each shard.

    ``ends`` are the running totals of the partitions' rows. The partitions are
    halved again and again, and the shards' places split between the halves, each
    draw seeded by the half that it belongs to; so every task finds its own line,
    and the same one when it runs again, without the whole matrix.
    """
    low, high, places = 0, len(ends), shard_sizes
    while high - low > 1:
        middle = (low + high) // 2
        before = int(ends[low - 1]) if low else 0
        draws, rest = int(ends[middle - 1]) - before, int(ends[high - 1]) - before
        rng = np.random.default_rng([seed, low, high])
        left = np.zeros_like(places)
        for shard, size in enumerate(places.tolist()):
            rest -= size
            left[shard] = hypergeometric(rng, size, rest, draws)
            draws -= int(left[shard])
        if partition < middle:
            high, places = middle, left
        else:
            low, places = middle, places - left
    return places


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to n_shards - 1) and ``slot`` (from 0, without gaps) to all rows.

    Shard sizes differ by one row at most. Columns of those names are replaced;
    values play no part, so NULLs and repeated rows are dealt like all others.
    ``df`` must give the same rows in the same partitions each time it is read, as
    a stored table or a checkpoint does: a first pass counts the partitions' rows.
    """
    df = df.drop("shard", "slot")
    row = F.monotonically_increasing_id()
    found = df.select(F.shiftright(row, 33).alias("part")).groupBy("part").count().toPandas()
    rows = np.zeros(int(found["part"].max()) + 1 if len(found) else 1, np.int64)
    rows[found["part"]] = found["count"]
    ends, total = np.cumsum(rows), int(rows.sum())
    sizes = np.full(n_shards, total // n_shards) + (np.arange(n_shards) < total % n_shards)
    dealt: dict[int, np.ndarray] = {}

    @F.pandas_udf("int")
    def deal(row: pd.Series) -> pd.Series:
        part, place = row.to_numpy() >> 33, row.to_numpy() & ((1 << 33) - 1)
        out = np.empty(len(row), np.int32)
        for p in np.unique(part).tolist():
            if p not in dealt:
                dealt.clear()
                shards = np.repeat(np.arange(n_shards, dtype=np.int32),
                                   matrix_line(p, ends, sizes, seed))
                dealt[p] = np.random.default_rng([seed, p]).permutation(shards)
            out[part == p] = dealt[p][place[part == p]]
        return pd.Series(out)

    n_groups = int(sizes.max()) // GROUP_ROWS + 1
    marked = (df.withColumn("_row", row).withColumn("shard", deal("_row"))
              .withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), "_row"), F.lit(n_groups)))
              .withColumn("_order", F.xxhash64(F.lit(seed + 1), "_row")))
    mixed = Window.partitionBy("shard", "_group").orderBy("_order", "_row")
    slots = marked.withColumn("slot", F.row_number().over(mixed).cast("long") - 1)
    if n_groups > 1:
        sizes = marked.groupBy("shard", "_group").count()
        before = sizes.select("shard", "_group", (F.sum("count").over(
            Window.partitionBy("shard").orderBy("_group")) - F.col("count")).alias("_before"))
        slots = slots.join(before, ["shard", "_group"]).withColumn(
            "slot", F.col("slot") + F.col("_before"))
    return slots.select(*df.columns, "shard", "slot")
