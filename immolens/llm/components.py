"""Connected components of a link table, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immolens.llm.documents import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each linked node.

    ``links`` has columns ``a`` and ``b`` of one sortable type. Links are turned
    towards the smallest neighbour of both ends in turn (large-star and
    small-star), until every component is a star around its root. No step holds
    a component in one place, and each costs as much as there are links left.
    NULL ends and links of a node with itself are ignored.
    """
    links = links.select("a", "b").where("a <> b")
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return stars.selectExpr("a AS node", "b AS root").unionByName(
                stars.selectExpr("b AS node", "b AS root").distinct()
            )
        before = now

        both = stars.unionByName(stars.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "least AS b").distinct()

        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").selectExpr("b AS a", "least AS b")
        stars = cut_lineage(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
