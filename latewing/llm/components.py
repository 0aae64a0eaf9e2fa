"""Connected components of a link table, computed by the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewing.llm.blocks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two id columns of the same type, in either direction; repeated
    links and links of an id to itself are harmless. Returns ``id`` and
    ``component`` for every id that a link to another id names.

    Stars are merged in turns: each id passes its smallest neighbour first to its
    larger neighbours, then to its smaller ones, until every id has one neighbour that is
    smaller, or only larger ones. Every turn is a keyed minimum and a join, so an id with
    very many links is combined before the shuffle and split by adaptive execution. Each
    turn is written to the shared folder.
    """
    a, b = links.columns
    stars = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
        "components",
    )
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (
            both.join(low, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        stars = stored(
            larger.join(low, "u").select(F.inline(moved)).where(F.col("u") != F.col("v")).distinct(), "components"
        )
    roots = stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _are_stars(links: DataFrame) -> bool:
    """Whether no id has two smaller neighbours, or smaller and larger ones."""
    ends = links.select(F.col("u").alias("id"), F.lit(1).alias("below")).unionByName(
        links.select(F.col("v").alias("id"), F.lit(0).alias("below"))
    )
    sides = ends.groupBy("id").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return sides.where("below > 1 or (below = 1 and least = 0)").isEmpty()
