"""Connected components of a link table, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored


def roots_of(parents: DataFrame) -> DataFrame:
    """Follow ``parents`` (node, parent; no circles) up to the nodes that have no parent."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        parents = stored(
            parents.join(above, "parent", "left").select(
                "node", F.coalesce("grandparent", "parent").alias("parent"), F.col("grandparent").isNotNull().alias("moved")
            ),
            "component-parents",
        )
        moved = not parents.where("moved").isEmpty()
        parents = parents.drop("moved")
        if not moved:
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, named by its smallest node.

    ``links`` has two columns of one sortable type, in any direction and with
    repeats; links with a null end or to themselves count for nothing.  Returns
    (node, component) for nodes other than the component's smallest.  In each
    round every node joins its smallest neighbour and the links are redrawn
    between the groups so formed, which at least halves the nodes still linked.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    rounds: list[DataFrame] = []
    edges = stored(edges, "component-links")
    while not edges.isEmpty():
        group = roots_of(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent")))
        rounds.append(group)
        high, low = group.select(F.col("node").alias("high"), F.col("parent").alias("h")), group.select(F.col("node").alias("low"), F.col("parent").alias("l"))
        moved = edges.join(high, "high", "left").join(low, "low", "left")
        h, l = F.coalesce("h", "high"), F.coalesce("l", "low")
        edges = stored(moved.where(h != l).select(F.greatest(h, l).alias("high"), F.least(h, l).alias("low")).distinct(), "component-links")
    if not rounds:
        return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    # A group of a late round holds groups of the earlier ones.
    found = rounds.pop().withColumnRenamed("parent", "component")
    while rounds:
        upper = found.select(F.col("node").alias("parent"), F.col("component").alias("upper"))
        inner = rounds.pop().join(upper, "parent", "left").select("node", F.coalesce("upper", "parent").alias("component"))
        found = stored(inner.unionByName(found), "components")
    return found
