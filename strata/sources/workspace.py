"""Where warehouse jobs keep the tables they write.

A job that runs several loads stores each load's result as a Parquet table and
reads the next load's input from it. That both models the stored target of the
warehouse and cuts the lineage, so a lost executor recomputes one load, not the
whole chain. Tables live below the folder that the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "warehouse jobs write their tables below it"
        )
    return root.rstrip("/")


class Workspace:
    """A fresh folder per job run, holding the tables that the run writes."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"
        self._written: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store `df` as `table` (replacing it) and return the stored rows."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        self._written.add(table)
        return self.read(table)

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """Store the run's result and remove all other tables that this workspace has written.

        Rows of the others must not be read any more, `df` itself excepted.
        """
        kept = self.write(df, table)
        for name in self._written - {table}:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written = {table}
        return kept

    def append(self, df: DataFrame, table: str) -> DataFrame:
        self._written.add(table)
        df.write.mode("append").parquet(self.path(table))
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))
