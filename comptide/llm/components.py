"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptide.session import new_work_path
from comptide.sources.sinks import write_and_read


def _shrink(edges: DataFrame) -> tuple[list[DataFrame], str]:
    """Contract a graph (columns a and b) round by round until no edge is left.

    In each round every node joins the neighbour, or itself, that comes last in an order new
    to the round, and the graph shrinks to the nodes chosen.  Every other order is random, so
    the number of rounds grows with the logarithm of the longest path.  The orders between go by
    the number of neighbours, so that a star of any size is gone after one round.  Rounds are
    written to the shared work folder: a lost executor repeats no more than one of them, and no
    node's neighbours are gathered.  Returns each round's table (node, next) and the folder.
    """
    path = new_work_path(edges.sparkSession, "components")
    edges = write_and_read(edges, f"{path}/edges=0")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        n = len(steps) + 1
        both = edges.union(edges.select("b", "a"))
        size, own_size = F.lit(0), F.lit(0)
        if n % 2:
            both = both.join(both.groupBy(F.col("a").alias("b")).agg(F.count("*").alias("size")), "b")
            size, own_size = F.col("size"), F.count("*")
        place = F.struct(size.alias("size"), F.xxhash64("b", F.lit(n)).alias("hash"))
        chosen = both.groupBy("a").agg(F.max_by("b", place).alias("to"), F.max(place).alias("place"), own_size.alias("own_size"))
        joins = F.col("place") > F.struct(F.col("own_size").alias("size"), F.xxhash64("a", F.lit(n)).alias("hash"))
        step = write_and_read(chosen.select(F.col("a").alias("node"), F.when(joins, F.col("to")).otherwise(F.col("a"))
                                            .alias("next")), f"{path}/step={n}")
        steps.append(step)
        moved = edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a != to_b")
        edges = write_and_read(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
                               f"{path}/edges={n}")
    return steps, path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both long).

    A component is named by one of its nodes.
    """
    steps, path = _shrink(edges.select("a", "b").where("a != b").distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    found = steps[-1].select("node", F.col("next").alias("component"))
    for step in reversed(steps[:-1]):
        later = found.toDF("next", "component")
        found = step.join(later, "next", "left").select("node", F.coalesce("component", "next").alias("component"))
    return write_and_read(found, f"{path}/found")
