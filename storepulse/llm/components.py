"""Connected components of a link table, by rounds of joins and sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``root`` that each ``node`` of the links (a, b) reaches, for every node but the roots.

    Each round hangs every node's larger neighbours, and then its smaller ones,
    onto the smallest of them, until every component is a star around its least
    node.  Links with a null end or to the node itself say nothing; no links give
    no rows.  Rounds are checkpointed to the shared folder, so a lost executor
    costs no more than the round it was in.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = links.checkpoint(), None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = smaller.union(least).distinct().checkpoint()
    return links
