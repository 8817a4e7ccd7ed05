"""Connected components of a table of links, by alternating stars.

Every round replaces links by links to the smallest neighbour, first upwards
and then downwards, until nothing changes; the number of rounds grows with the
logarithm of the longest chain. Minima are aggregated before they are
shuffled, so a row with very many links is no burden on one task, and every
round is checkpointed in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage


def _star(links: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of every row to the smallest row among them and itself."""
    both = links.union(links.select("b", "a")) if upwards else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if upwards:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least.where("a != m")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) -> every linked row ``a`` except each component's smallest, with that smallest row ``b``."""
    links = cut_lineage(links.toDF("a", "b").where("a != b").distinct())
    mark = None
    while True:
        links = cut_lineage(_star(_star(links, True), False))
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
        if now == mark:
            return links
        mark = now
