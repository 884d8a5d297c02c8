"""Bounded samples of labelled rows for fitting classifiers, and the folds they are drawn from."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(rows: DataFrame, label: str, per_class: int, seed: int = 7) -> pd.DataFrame:
    """About `per_class` rows of each value of `label`, or all of a value that has fewer.

    Rows are chosen by a seeded hash of all columns, so reruns agree. Only the
    counts by value and the sample itself reach the driver; labels must have
    few values. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.limit(0).toPandas()
    draw = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(share)
    sample = rows.where(draw < share).toPandas()
    return sample.sort_values(list(sample.columns), kind="stable").reset_index(drop=True)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, keep: Column) -> pd.DataFrame:
    """Whole texts (`doc_id`, `text`, `label`) of a bounded sample of labelled documents for which `keep` holds.

    The ids are sampled first, from the narrow label table, so the documents
    meet a table of at most a few times `per_class` rows and are not shuffled.
    """
    ids = labelled_sample(labels.where(keep).select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"]), "label", per_class)
    if ids.empty:
        return pd.DataFrame({"doc_id": [], "text": [], "label": []})
    chosen = docs.sparkSession.createDataFrame(ids, "doc_id long, label int")
    found = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return found.toPandas().sort_values(["doc_id", "text"], kind="stable").reset_index(drop=True)
