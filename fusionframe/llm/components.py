"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusionframe.session import written

#: Links up to which a round runs in one task per core. With more of them Spark deals them out, and may split what hubs have.
FEW_LINKS = 4_000_000


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for all nodes of ``links`` (a, b).

    Alternates two steps until each node has one link, to the smallest of its
    component: every node hands its larger neighbours to the smallest one it
    knows, then its smaller ones. The links stay as many at most, and each round
    is two joins on node ids, so a large component is never gathered in one
    place. Nor is a large hub: only up to ``FEW_LINKS`` does one task have all of its links.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    cores, few = links.sparkSession.sparkContext.defaultParallelism, edges.count() <= FEW_LINKS

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(cores, "a") if few else rows

    while True:
        both = dealt(edges.withColumn("up", F.lit(1)).unionByName(_turned(edges).withColumn("up", F.lit(0))))
        ends = both.groupBy("a").agg(F.sum("up").alias("ups"), F.count("*").alias("n"))
        if not ends.where("ups > 1 or ups = 1 and n > 1").agg(F.count("*")).first()[0]:
            break
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = dealt(dealt(_turned(edges)).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select("a", F.col("m").alias("b")).unionByName(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = written(dealt(small).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
