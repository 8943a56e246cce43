"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopflow.session import stage


def _point_down(links: DataFrame) -> DataFrame:
    """Links as distinct (high, low) pairs, without loops."""
    return links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``high``, ``low``, in
    any order), where root is the smallest node it is connected with.

    Alternates two steps: each node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows. The links turn into one
    star per component after a number of rounds that grows with the logarithm
    of the graph. Minima are taken map-side, so a hub of any degree is one row
    per task; links are never gathered."""
    links = stage(_point_down(links), "links")
    while True:
        roles = links.select(F.col("high").alias("node")).unionByName(links.select(F.col("low").alias("node")).distinct())
        if roles.groupBy("node").count().where("count > 1").isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = stage(both.groupBy("high").agg(F.min("low").alias("m")).select("high", F.least("m", "high").alias("m")), "least")
        links = stage(_point_down(both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low")).unionByName(least.select("high", F.col("m").alias("low")))), "links")
        least = stage(links.groupBy("high").agg(F.min("low").alias("m")), "least")
        links = stage(_point_down(links.join(least, "high").select(F.col("low").alias("high"), F.col("m").alias("low")).unionByName(least.select("high", F.col("m").alias("low")))), "links")
