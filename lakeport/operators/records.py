"""Record versions in the arrival files.

A record (``cicid``) can arrive again in a later monthly file once it is
corrected. The current version is the one from the greatest file
``(i94yr, i94mon)``, then the greatest ``dtadfile`` text (NULL lowest).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("i94yr", "i94mon", "dtadfile")


def latest_versions(raw: DataFrame, columns: Sequence[str] = None, key: str = "cicid",
                    order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the version that sorts last by ``order``.

    Only ``columns`` (plus the key) are carried through the shuffle. Remaining
    ties between distinct rows are broken by the carried columns, so the
    result is deterministic. This is one aggregate (``max`` of a struct) with a
    map-side partial step: a key holding a large share of the rows is reduced
    before the shuffle instead of landing whole in one task.
    """
    columns = [c for c in (columns or raw.columns) if c != key]
    payload = list(order) + [c for c in columns if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in payload])).alias("_best")
    return raw.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in columns])
