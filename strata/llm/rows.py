"""Meeting wide rows with a list of keys, without moving the rows that the list says nothing about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that a key is first reduced to. The list of those in use has this many rows at most, so it can be broadcast.
REDUCED = 1 << 20


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` (a hash, never null) is in the one column of `keys`, and all others, unchanged.

    Both sides are first compared by the key reduced to few values. Most rows
    meet none of those in use and stay where they are; only the rest are
    compared by the whole key, and shuffled if the list is long. `keys` is read
    three times and should be a stored table.
    """
    (name,) = keys.columns
    reduce_ = lambda c: F.pmod(c, F.lit(REDUCED)).cast("int")
    used = F.broadcast(keys.select(reduce_(F.col(name)).alias("_reduced")).distinct())
    wanted = keys.select(F.col(name).alias("_wanted")).distinct()
    near = rows.join(used, reduce_(key) == used["_reduced"], "left_semi")
    far = rows.join(used, reduce_(key) == used["_reduced"], "left_anti")
    same = key == wanted["_wanted"]
    return near.join(wanted, same, "left_semi"), far.union(near.join(wanted, same, "left_anti"))
