"""Whitening of embedding vectors: leading principal components with unit variance.

Vectors are rounded down to fixed-point numbers first. Sums over whole numbers don't
depend on their order, so every run and every partitioning gives the same components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeport.llm.spectrum import EPSILON, leading_eigenpairs

#: Entries from here on, after scaling, are too large for exact sums.
LARGEST = 2.0 ** 40


@dataclass
class Whitening:
    """What ``fit`` learns. ``components`` are unit vectors by falling variance."""
    scale: int
    n: int
    centre: np.ndarray      # whole numbers near the mean
    rest: np.ndarray        # sums over all vectors, less n times the centre
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray   # shares of the total variance


def _entries(column: str, scale: int) -> Column:
    """The vector in fixed point; NULL if it is empty or an entry is NULL, NaN, infinite or too large."""
    scaled = F.transform(column, lambda v: v.cast("double") * scale)
    bad = F.exists(scaled, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) >= LARGEST))
    return F.when((F.size(column) > 0) & ~bad, F.transform(scaled, lambda v: F.floor(v)))


def _moments(vectors: DataFrame, centre: np.ndarray, products: bool = True) -> np.ndarray:
    """Count, sums and products of the vectors less ``centre``, added up over all tasks.

    ``vectors`` has one column, an array as long as ``centre``.
    """
    width = len(centre)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + products * width ** 2)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width) - centre
            total[0] += len(rows)
            total[1:width + 1] += rows.sum(axis=0)
            if products:
                rows = rows.astype(float)
                total[width + 1:] += (rows.T @ rows).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    parts = vectors.mapInArrow(added, "total array<double>").select(F.posexplode("total"))
    found = parts.groupBy("pos").agg(F.sum("col").alias("total")).toPandas()
    total = np.zeros(1 + width + products * width ** 2)
    total[found["pos"]] = found["total"]
    return total


def fit(df: DataFrame, k: int = 8, scale: int = 1024, vector_column: str = "embedding") -> Whitening | None:
    """Learn the ``k`` leading components from all usable vectors; None if there is none.

    An entry v counts as the whole number floor(``scale`` * v). Vectors that are NULL or
    empty, or hold a NULL, NaN, infinite or huge entry, are left out, as are those of
    another length than most. There are fewer components where fewer have a variance.
    """
    vectors = df.select(_entries(vector_column, scale).alias("v")).where("v IS NOT NULL")
    usual = vectors.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"), F.first("v").alias("v"))
    usual = usual.orderBy(F.desc("n"), F.desc("width")).head()
    if usual is None:
        return None
    vectors, start = vectors.where(F.size("v") == usual.width), np.array(usual.v, np.int64)
    n, *rest = _moments(vectors, start, products=False).tolist()
    centre = start + np.array([round(Fraction(int(s), int(n))) for s in rest], np.int64)
    total = _moments(vectors, centre)
    n, rest = int(total[0]), [int(s) for s in total[1:len(centre) + 1]]
    products = total[len(centre) + 1:].reshape(len(centre), -1)
    covariance = np.array([[float(Fraction(n * int(p) - a * b, n * n)) for p, b in zip(row, rest, strict=True)]
                           for row, a in zip(products, rest, strict=True)])
    values, components = leading_eigenpairs(covariance, k)
    varied = values > 64 * len(centre) * EPSILON * np.trace(covariance)
    return Whitening(scale, n, centre, np.array(rest, object), values[varied], components[varied],
                     values[varied] / max(np.trace(covariance), EPSILON))


def with_whitened(df: DataFrame, model: Whitening, vector_column: str = "embedding",
                  into: str = "whitened") -> DataFrame:
    """Add a struct of ``values``, the vector along each component in standard deviations,
    and ``deviation``: the exact squared distance of n times the vector from the sum of
    all n. It is NULL for vectors that ``fit`` leaves out; a column of that name is replaced."""
    weights = (model.components / np.sqrt(model.variances)[:, None]).T
    mean = (model.rest / model.n).astype(float)
    width = len(model.centre)

    @F.pandas_udf("values array<double>, deviation decimal(38, 0)")
    def projected(vectors: pd.Series) -> pd.DataFrame:
        usable = np.array([v is not None and len(v) == width for v in vectors], bool)
        rows = np.stack([v for v, use in zip(vectors, usable, strict=True) if use] or [model.centre]) - model.centre
        exact = rows.astype(object) * model.n - model.rest
        if width * float(np.abs(exact).max()) ** 2 < 2.0 ** 62:
            exact = exact.astype(np.int64)
        values = iter(zip((rows - mean) @ weights, (exact * exact).sum(axis=1).tolist(), strict=True))
        return pd.DataFrame([(v.tolist(), Decimal(d)) for use in usable if use for v, d in [next(values)]],
                            columns=["values", "deviation"], index=np.flatnonzero(usable)).reindex(
            range(len(usable))).astype(object).where(lambda f: f.notna(), None)

    return (df.withColumn(into, projected(_entries(vector_column, model.scale)))
            .withColumn(into, F.when(F.col(into)["values"].isNotNull(), F.col(into))))


def identity_error(whitened: DataFrame, k: int) -> float:
    """The largest difference between the covariance of whitened vectors and the identity.

    ``whitened`` has one column, arrays of ``k`` values; without any it is 0.
    """
    n, *total = _moments(whitened, np.zeros(k)) if k else (0,)
    if not n:
        return 0.0
    mean, products = np.array(total[:k]) / n, np.array(total[k:]).reshape(k, k) / n
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())
