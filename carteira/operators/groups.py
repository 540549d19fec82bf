"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """The table (node, group) for the nodes of ``links`` (columns ``a`` and ``b``): ``group`` is the
    least node that can be reached.

    Every node takes the least group among its neighbours and then that group's own, until
    nothing changes. That takes few rounds where groups are a few links across.
    """
    both = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("group")), "groups")
    while True:
        near = both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("near"))
        nearer = groups.join(near, groups["node"] == near["a"]).select("node", F.least("group", "near").alias("group"), F.col("group").alias("before"))
        own = nearer.select(F.col("node").alias("group"), F.col("group").alias("further"))
        renewed = materialize(nearer.join(own, "group").select("node", F.least("group", "further").alias("group"), "before"), "groups")
        groups = renewed.select("node", "group")
        if renewed.where("group < before").isEmpty():
            return groups
