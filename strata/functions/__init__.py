"""Column expressions: key cleaning, hashing, text forms and time arithmetic."""

from strata.functions.keys import (
    add_change_hash,
    add_hash_key,
    clean_key,
    clean_keys,
    hash_of,
    hex_keys,
    md5_utf16,
    value_text,
)
from strata.functions.times import (
    interval_text,
    minus_tick,
    plus_micros,
    sequence_load_time,
    ts_lit,
)

__all__ = [
    "add_change_hash",
    "add_hash_key",
    "clean_key",
    "clean_keys",
    "hash_of",
    "hex_keys",
    "md5_utf16",
    "value_text",
    "interval_text",
    "minus_tick",
    "plus_micros",
    "sequence_load_time",
    "ts_lit",
]
