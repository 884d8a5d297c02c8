"""Numbering rows across a whole table without a one-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one
task. :func:`number_rows` instead range-partitions the rows on the order (Spark
samples the boundaries, so a hot value range is split), numbers rows inside
each partition, stores the result once so the numbers are fixed, and adds the
row counts of all earlier partitions. The offset table has one row per
partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[str], name: str, start: int = 1) -> DataFrame:
    """Add `name`: the row's position in the ascending `order` over the table.

    `order` must be a total order (unique), or tied rows are numbered in an
    arbitrary but fixed order.
    """
    order = list(order)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_gid", F.monotonically_increasing_id())
    )
    # Store once: the ids depend on partitioning and must not be recomputed.
    fixed = ranged.checkpoint(eager=True)
    part = F.shiftright(F.col("_gid"), 33)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        fixed.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + F.col("_gid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start))
        .drop("_gid", "_part", "_offset")
    )
