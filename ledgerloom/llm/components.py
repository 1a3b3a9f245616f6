"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component_id) of every vertex of ``edges`` (a, b); the component's smallest id names it.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until nothing changes: each
    vertex hands its larger neighbours, then its smaller ones, to the smallest vertex it knows.  The
    edges of each round are written to shared storage, so a lost executor costs no earlier round.
    Neighbourhoods are only ever reduced to their minimum, never gathered.
    """
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    links = stored(links, "edges")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        links = (joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        links = stored(links, "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct()
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionAll(roots.select("id", F.col("id").alias("component_id"))))
