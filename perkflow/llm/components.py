"""Connected components of a link table, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.session import ensure_checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a, b``): ``node, root``, the smallest node that its links lead to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Each step keeps the
    components and shortens the paths, so the number of rounds grows with the
    logarithm of the longest path. A hub's links are aggregated to one minimum;
    they are never gathered. Rounds are checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.where("a != b").select(larger, smaller).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = links.where("a != b").distinct()
        nearest = links.groupBy("a").agg(F.min("b").alias("root"))
        handed = links.join(nearest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = (handed.union(nearest.select("a", F.col("root").alias("b")))
                 .select(larger, smaller).distinct().checkpoint())
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
