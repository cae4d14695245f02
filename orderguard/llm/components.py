"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each id in ``edges`` (a, b).

    Alternates two star operations until nothing changes: every id hooks its larger
    neighbours, then its smaller ones, to the smallest id it sees.  Each round only
    groups and joins by id, and its result is checkpointed, so lineage stays short
    and a lost executor costs one round.  Ids without an edge are not returned.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = (joined.select("a", F.col("least").alias("b"))
                 .unionByName(joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
