"""Connected components of a link table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both long);
    the component is named by its smallest node.

    Each round maps every node to the first node of its neighbourhood in a
    hashed order, follows that map a second step, and rewrites the links by it.
    A star is joined in one round; any other graph shrinks by a constant factor.
    Only (node, node) pairs are moved, and every grouping is a minimum that is
    combined before the shuffle.
    """
    links = links.where("a != b").select("a", "b").distinct()
    names = None
    while not (links := materialize(links, "links")).isEmpty():
        both = links.union(links.select("b", "a"))
        order = F.struct(F.xxhash64("n").alias("h"), F.col("n"))
        step = (both.select("a", F.col("b").alias("n")).union(both.select("a", F.col("a").alias("n")))
                .groupBy("a").agg(F.min(order)["n"].alias("to")))
        first = materialize(step.join(step.toDF("to", "then"), "to").select("a", F.col("then").alias("to")), "links-first")
        if names is None:
            names = first.toDF("node", "top")
        else:
            names = (names.join(first, names.top == first.a, "left")
                     .select("node", F.coalesce("to", "top").alias("top")))
        to_a = first.toDF("a", "x")
        to_b = first.toDF("b", "y")
        links = (links.join(to_a, "a").join(to_b, "b")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .where("a != b").distinct())
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = materialize(names, "links-names")
    least = names.groupBy("top").agg(F.min("node").alias("component"))
    return materialize(names.join(least, "top").select("node", "component"), "components")
