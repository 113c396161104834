"""Connected components of a link table, by contraction.

Each round every node moves to its lowest neighbour (or stays), the links follow, and links that
have become loops or repeats drop out. The first two rounds compare plain ids, which folds a star;
the others compare hashed ids, which makes long chains shrink by a constant factor each time.
Links stay in shuffled tables throughout; the Python side only asks whether any are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stimmung.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``: the smallest id it is linked to,
    directly or through others, itself included. Loops, nulls and repeated links are harmless."""
    left = _tidy(links)
    steps: list[DataFrame] = []
    while not left.isEmpty():
        ranked_by = (lambda c: F.xxhash64(c, F.lit(len(steps)))) if len(steps) >= 2 else F.col
        both = left.select(F.col("a").alias("id"), F.col("b").alias("other")).union(left.select("b", "a"))
        low = F.min(F.struct(ranked_by("other").alias("rank"), F.col("other").alias("id")))
        parents = cut_lineage(
            both.groupBy("id").agg(low.alias("low"))
            .select("id", F.when(F.col("low.rank") < ranked_by("id"), F.col("low.id")).otherwise(F.col("id")).alias("parent")))
        steps.append(parents)
        moved = (left.join(parents.select(F.col("id").alias("a"), F.col("parent").alias("pa")), "a")
                 .join(parents.select(F.col("id").alias("b"), F.col("parent").alias("pb")), "b"))
        left = _tidy(moved.select(F.col("pa").alias("a"), F.col("pb").alias("b")))
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    labels = steps[0].select("id", F.col("parent").alias("root"))
    for step in steps[1:]:
        labels = (labels.join(step.select(F.col("id").alias("root"), "parent"), "root", "left")
                  .select("id", F.coalesce("parent", "root").alias("root")))
    labels = cut_lineage(labels)
    smallest = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(smallest, "root").select("id", "component")


def _tidy(links: DataFrame) -> DataFrame:
    ordered = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return cut_lineage(ordered.distinct())
