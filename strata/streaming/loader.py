"""Streams of deliveries applied to stored warehouse tables.

A delivery stream is read with Structured Streaming and each micro-batch is
handed to a loader through ``foreachBatch``. The stored target is the only
state: a batch reads the target as the previous batches left it and writes its
own output under its batch id, replacing what an earlier attempt of the same
batch wrote. ``foreachBatch`` may run a batch again after a failure; because
the batch reads only output of *earlier* batches and overwrites its own, the
retry gives the same rows and appends nothing twice. The stream's checkpoint
records which deliveries were applied, so a restarted stream resumes after the
last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch"


class BatchTable:
    """A table stored as one folder per micro-batch (``<root>/_batch=<id>``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        """Store a batch's rows, replacing an earlier attempt of the same batch."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{BATCH_COL}={batch_id}")

    def _all(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.root)
        except AnalysisException as fault:
            # Only a table that no batch has written yet counts as empty.
            if fault.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read_before(self, batch_id: int) -> DataFrame | None:
        """Rows written by batches before `batch_id` (None if there are none)."""
        df = self._all()
        if df is None:
            return None
        return df.where(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)

    def read_latest_before(self, batch_id: int) -> DataFrame | None:
        """Rows of the newest batch before `batch_id`: for tables rewritten whole per batch."""
        df = self._all()
        if df is None:
            return None
        last = df.where(F.col(BATCH_COL) < batch_id).agg(F.max(BATCH_COL)).first()[0]
        if last is None:
            return None
        return df.where(F.col(BATCH_COL) == last).drop(BATCH_COL)

    def latest_per_key_before(self, batch_id: int, keys: list[str], touched: DataFrame | None = None,
                              where=None) -> DataFrame | None:
        """Each key's rows from the newest batch before `batch_id` that wrote the key.

        For tables where a batch writes only the keys it touched. With
        `touched`, only those keys are read past the scan; `where` limits the
        rows considered.
        """
        df = self._all()
        if df is None:
            return None
        df = df.where(F.col(BATCH_COL) < batch_id)
        if where is not None:
            df = df.where(where)
        if touched is not None:
            df = df.join(touched.select(*keys).distinct(), keys, "left_semi")
        newest = df.groupBy(*keys).agg(F.max(BATCH_COL).alias("_newest"))
        return df.join(newest, keys).where(F.col(BATCH_COL) == F.col("_newest")).drop("_newest", BATCH_COL)

    def read(self) -> DataFrame | None:
        df = self._all()
        return None if df is None else df.drop(BATCH_COL)


def load_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start applying `apply_batch(batch_df, batch_id)` to each micro-batch of `stream`.

    With `available_now`, the query processes what has arrived and stops;
    otherwise it keeps running on `processing_time` triggers.
    """
    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_available(stream: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Apply every delivery that has arrived, then stop."""
    query = load_stream(stream, apply_batch, checkpoint, available_now=True)
    query.awaitTermination()
