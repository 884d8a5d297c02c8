"""Time arithmetic on TIMESTAMP_NTZ columns.

Load times are wall-clock timestamps without a zone. A tick, the gap between
two adjoining validity intervals, is one microsecond, Spark's finest unit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata import spec


def ts_lit(value: _dt.datetime | _dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or an ISO text.

    The value goes through its ISO text, which Spark reads in the proleptic
    Gregorian calendar, so early dates such as year 1 keep their day.
    """
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def plus_micros(ts: Column | str, micros: Column | int) -> Column:
    """`ts` shifted by a number of microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.lit(micros) if isinstance(micros, int) else micros
    return F.timestamp_add("MICROSECOND", micros, ts)


def minus_tick(ts: Column | str) -> Column:
    """End of the interval that ends just before `ts`."""
    return plus_micros(ts, -1)


def sequence_load_time(
    df,
    load_col: str = spec.SRC_LOAD,
    seq_col: str = spec.SRC_SEQ,
    out: str = spec.LOAD_TS,
):
    """Give every row of one delivery its own load time.

    `out = load_col + seq_col microseconds`, so rows that landed together keep
    their order inside the delivery and can be told apart by time alone.
    """
    return df.withColumn(out, plus_micros(load_col, F.coalesce(F.col(seq_col), F.lit(0))))


def interval_text(ts: Column | str) -> Column:
    """Interval end as `yyyy-MM-dd HH:mm:ss.ffffff` text.

    Ends at year 1 and year 9999 do not fit every client's timestamp type,
    so reports carry them as text.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, spec.TS_TEXT)
