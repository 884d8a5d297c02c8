"""Connected components of a link table, by Spark joins alone.

Links alternate between two steps until nothing changes: every node hands its
larger neighbours, then its smaller ones, to the smallest neighbour it knows.
Each step keeps the components and shortens their paths, so even long chains
end as stars after a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import Workspace


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """Every node's neighbours (larger or smaller ones) linked to the smallest node among them and itself."""
    if larger:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = near.join(least, "u")
    if larger:
        out = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `root` (the component's smallest node) for every linked node.

    `links` has the node columns `a` and `b`, in either order, of one type;
    nulls, loops and repeated links change nothing. No links give no rows.
    """
    ws = Workspace(links.sparkSession, "components")
    now = ws.write(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links_0")
    state, step = None, 0
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            break
        state, step = mark, step + 1
        now = ws.write(_hand_over(_hand_over(now, larger=True), larger=False), f"links_{step}")
    members = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return ws.keep(members.union(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()), "components")
