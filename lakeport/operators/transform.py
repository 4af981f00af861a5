"""Projection, filtering, filling, keys, dedupe, ordering and sampling operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, columns: Mapping) -> DataFrame:
    """Select and rename: ``{output_name: source}`` where source is a column
    name (quoted as needed, so names with spaces or hyphens work) or a Column.
    A ``(source, type)`` pair casts with ``try_cast``: bad values give NULL."""
    out = []
    for name, src in columns.items():
        dtype = None
        if isinstance(src, tuple):
            src, dtype = src
        c = F.col(f"`{src}`") if isinstance(src, str) else src
        if dtype is not None:
            c = c.try_cast(dtype)
        out.append(c.alias(name))
    return df.select(*out)


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the literal exactly (case-sensitive; NULL dropped)."""
    return df.filter(F.col(column) == F.lit(value))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(column).isNull())


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add computed columns, or replace existing ones in place."""
    return df.withColumns(exprs)


def fill_missing(df: DataFrame, defaults) -> DataFrame:
    """Fill NULLs: a dict gives a default per column (NaN in doubles is also
    replaced); a single string fills every string column and leaves the rest."""
    if isinstance(defaults, Mapping):
        return df.na.fill(dict(defaults))
    return df.na.fill(defaults)


def with_surrogate_key(df: DataFrame, name: str, columns: Sequence[str] = None) -> DataFrame:
    """Add a non-null 64-bit id.

    With ``columns`` the id is ``xxhash64`` of those columns: repeatable across
    runs and partitionings (uniqueness is then checked, not assumed). Without,
    ``monotonically_increasing_id`` gives unique ids with gaps that depend on
    the partitioning.
    """
    if columns:
        # The hash skips NULLs; where there are any, it also takes in which columns they are in.
        nulls = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(str(k))) for k, c in enumerate(columns)])
        key = F.xxhash64(*[F.col(c) for c in columns], F.nullif(nulls, F.lit("")))
    else:
        key = F.monotonically_increasing_id()
    return df.select(key.alias(name), *df.columns)


def dedupe(df: DataFrame, subset: Sequence[str] = None) -> DataFrame:
    """Remove rows equal in every column (or in ``subset``).

    Planned as a hash aggregate with a map-side partial step, so large groups
    of copies collapse before the shuffle.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


# Rows, about, that one task groups or sorts.
ROWS_PER_TASK = 500_000


def cluster(df: DataFrame, *columns: str) -> DataFrame:
    """Bring rows that are equal in ``columns`` together, in as many tasks as the rows call for.

    Grouping by these columns then needs no other shuffle, and the memory of a task grows
    neither with the table nor with the parts in which its files are read. Counts the rows
    first, which reads no column of a stored table.
    """
    n_tasks = df.count() // ROWS_PER_TASK + df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_tasks, *columns)


def sort_by(df: DataFrame, *columns) -> DataFrame:
    """Ascending sort, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in columns])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = None) -> DataFrame:
    """The first n rows; repeatable when ``order_by`` is given (ties broken by
    the remaining columns in order). Planned as a top-k, not a full sort."""
    if not order_by:
        return df.limit(n)
    keys = list(order_by) + [c for c in df.columns if c not in order_by]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def sample(df: DataFrame, fraction: float, seed: int = None, key: Sequence[str] = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With ``key`` the choice is a hash threshold on those columns, so the same
    rows are kept on every run and every partitioning; another ``seed`` picks
    others. Without it, rows are drawn per partition: repeatable only with a
    seed and the same partitions.
    """
    if key:
        h = F.conv(F.substring(F.md5(F.concat_ws("\u0001", *([] if seed is None else [F.lit(str(seed))]), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in key])), 1, 8), 16, 10).cast(T.LongType())
        return df.filter(h < F.lit(int(fraction * 2**32)))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def expand(df: DataFrame, column: str, alias: str = None) -> DataFrame:
    """One row per array element; NULL or empty arrays emit no row."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias(alias or column))
