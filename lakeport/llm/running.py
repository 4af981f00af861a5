"""Running totals over long groups, shared out among many tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeport.llm.stages import staged

COMBINED = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}


def with_running(df: DataFrame, group: str, order: list[str],
                 totals: dict[str, tuple[Column, str]]) -> DataFrame:
    """Add totals over each row's group up to the row itself; NULL is a group.

    ``totals`` maps each new column to a value and ``sum`` or ``bit_xor``. Rows are
    dealt by ranges of ``group`` and ``order``, so a group may span many tasks; each
    adds what the tasks before it have counted. NULLs in ``order`` come first.
    """
    parts = staged(df.repartitionByRange(group, *order)
                   .withColumn("_part", F.spark_partition_id()), "ordered")
    whole = parts.groupBy(group, "_part").agg(
        *[getattr(F, how)(value).alias(f"_earlier_{name}") for name, (value, how) in totals.items()])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select(F.struct(group, "_part").alias("_task"), *[
        F.coalesce(getattr(F, how)(f"_earlier_{name}").over(earlier), F.lit(0)).alias(f"_earlier_{name}")
        for name, (_, how) in totals.items()])
    here = (Window.partitionBy("_task").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    own = parts.withColumn("_task", F.struct(group, "_part")).select(
        "*", *[getattr(F, how)(value).over(here).alias(name) for name, (value, how) in totals.items()])
    return own.join(before, "_task").select(*df.columns, *[
        COMBINED[how](F.col(name), F.col(f"_earlier_{name}")).alias(name) for name, (_, how) in totals.items()])
