"""Business-key cleaning and MD5 hash keys.

Hash keys are MD5 digests of text encoded as UTF-16LE, written as 32
lower-case hex digits, so that the same business key gives the same hash key
in every table and in every database that follows the same convention.

* A key hash (hub or link) is computed from *cleaned* keys in declared order,
  joined by ``||``.
* A change hash is computed from payload columns sorted by name, each printed
  in a fixed text form with null as the empty string, joined by ``||``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import spec
from strata.functions.times import interval_text, ts_lit

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def clean_key(col: Column | str, dtype: T.DataType) -> Column:
    """Cleaned value of one business-key column.

    Text is trimmed, null or empty becomes ``'-1'``, then upper-cased. Integers
    that are null become -1; dates and timestamps that are null become the
    lowest timestamp. Other types cannot be key sources.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        return F.upper(F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit(spec.NULL_KEY_TEXT)))
    if isinstance(dtype, _INTEGRAL):
        return F.coalesce(c, F.lit(spec.NULL_KEY_INT).cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.coalesce(c, ts_lit(spec.MIN_TS).cast(dtype))
    if isinstance(dtype, _TIMES):
        return F.coalesce(c, ts_lit(spec.MIN_TS).cast(dtype))
    raise TypeError(f"a business key cannot be of type {dtype.simpleString()}")


def clean_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Overwrite every listed key column with its cleaned value."""
    return df.withColumns({c: clean_key(c, _dtype(df, c)) for c in cols})


def value_text(col: Column | str, dtype: T.DataType) -> Column:
    """Fixed text form of a value that feeds a hash.

    Decimals keep their scale, booleans print as 1/0, dates as yyyy-MM-dd and
    timestamps with seven fraction digits. Floating point has no stable text
    form and must be cast to a decimal first.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if isinstance(dtype, _TIMES):
        return F.concat(interval_text(c), F.lit("0"))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        raise TypeError("cast floating point columns to a decimal before hashing them")
    return c.cast("string")


def md5_utf16(text: Column) -> Column:
    """MD5 of text encoded as UTF-16LE, as lower-case hex. Null stays null."""
    return F.md5(F.encode(text, "UTF-16LE"))


def _joined(parts: Sequence[Column]) -> Column:
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(spec.SEP))
        pieces.append(p)
    return F.concat(*pieces)


def hash_of(df: DataFrame, cols: Sequence[str]) -> Column:
    """Key hash over the cleaned values of `cols`, in the given order."""
    if not cols:
        raise ValueError("a hash key needs at least one column")
    parts = [value_text(clean_key(c, _dtype(df, c)), _dtype(df, c)) for c in cols]
    return md5_utf16(_joined(parts))


def add_hash_key(df: DataFrame, name: str, cols: Sequence[str]) -> DataFrame:
    """Add a hub or link hash key computed from cleaned business keys."""
    return df.withColumn(name, hash_of(df, cols))


def change_hash_of(df: DataFrame, cols: Iterable[str]) -> Column:
    """Change hash over payload columns sorted by name, null as ''."""
    names = sorted(set(cols))
    if not names:
        raise ValueError("a change hash needs at least one payload column")
    parts = [F.coalesce(value_text(c, _dtype(df, c)), F.lit("")) for c in names]
    return md5_utf16(_joined(parts))


def add_change_hash(df: DataFrame, cols: Iterable[str], name: str = spec.CHANGE_HASH) -> DataFrame:
    """Add the change hash of the payload columns `cols`."""
    return df.withColumn(name, change_hash_of(df, cols))


def hex_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Store hash columns as upper-case hex text."""
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})
