"""Connected components of a graph held as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeport.llm.stages import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (a, b).

    Alternates large-star and small-star steps: each node's neighbours are tied
    to the smallest node near it, until every link leads straight to a root.
    Minima are folded before the shuffle, so a node with very many neighbours
    is never gathered in one place. A loop such as (a, a) makes a known node.
    """
    loops = links.select(F.col("a").alias("u")).union(links.select("b")).distinct()
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        links = (both.join(lowest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = links.groupBy("u").agg(F.min("v").alias("low"))
        tied = links.join(lowest, "u")
        links = staged(
            tied.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(lowest).distinct(), "components")
        if links.join(links.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            break
    return loops.join(links, "u", "left").select(
        F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
