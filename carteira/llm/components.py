"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize


def _to_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Links every node's neighbours to the least node among them and itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = links.join(least, "a")
    if keep_larger:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )


def components(links: DataFrame) -> DataFrame:
    """The table (node, component) for the nodes of ``links`` (columns ``a`` and ``b``).

    ``component`` is the least node that can be reached. Each round links the larger
    neighbours of every node to its least neighbour, then the smaller ones, until every
    component is a star around its least node; the number of rounds grows with the logarithm
    of the largest component. Each round's links are a written table. Links between a node
    and itself, repeated links and NULL ends are ignored.
    """

    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        table = materialize(pairs.where("a > b").distinct(), "links")
        state = table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(state)

    down = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    stars, state = written(down)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_least(both, keep_larger=True).where("a > b").distinct()
        stars, new_state = written(_to_least(larger, keep_larger=False))
        if new_state == state:
            break
        state = new_state
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
