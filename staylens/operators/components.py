"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import shared_dir


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One round of star contraction; ``links`` has ``a`` > ``b``, no repeats.

    First every node's larger neighbours are linked to the smallest node next
    to it, then every node's smaller neighbours and itself are.  Both keep the
    components and shorten paths.  Minima are aggregated and joined back, so a
    node with very many neighbours is never held by one task.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    # Of link (a, b), a is the larger neighbour of b.
    large = links.join(least, links["b"] == least["n"]).select("a", F.col("m").alias("b")).distinct()
    lower = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    return small.unionByName(lower.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two columns of ids; order, repeats, links to itself and
    links with a null do not matter.  Returns ``id`` and ``component``.
    Rounds are cut by checkpoints, so a lost executor repeats one round.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    ).checkpoint()
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = found
        edges = _toward_smallest(edges).checkpoint()
