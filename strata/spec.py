"""Constants and default column names shared by all operators.

Names are defaults: every operator takes the column names it works on as
arguments, so a warehouse with other conventions can pass its own.
"""

from __future__ import annotations

import datetime as _dt

# Open ends of a validity interval.
MIN_TS = _dt.datetime(1, 1, 1)
MAX_TS = _dt.datetime(9999, 12, 31)

# Hash of the unknown member and of placeholder rows: 16 zero bytes as hex.
ZERO_HASH = "0" * 32
# Surrogate key of the unknown dimension member.
ZERO_KEY = -1
# Cleaned value of a null or blank text key.
NULL_KEY_TEXT = "-1"
NULL_KEY_INT = -1
# Separator between values in hashed text.
SEP = "||"
# Text layout of interval ends (microsecond precision).
TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Column metadata: what a NOT NULL attribute holds where nothing is known.
ZERO_VALUE = "zero_value"

# System columns.
LOAD_TS = "load_ts"
RECORD_SOURCE = "record_source"
CHANGE_HASH = "change_hash"
CREATED_AT = "created_at"
UPDATED_AT = "updated_at"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
VERSION = "version"
IS_CURRENT = "is_current"
SEQ_NO = "seq_no"
EVENT_TS = "event_ts"
IS_ACTIVE = "is_active"
IS_FULL = "is_full"
ACTION = "action"

# Landing-table system columns as delivered.
SRC_LOAD = "dss_load_datetime"
SRC_SEQ = "dss_sequence_no"
SRC_SOURCE = "dss_record_source"
SRC_EVENT = "dss_event_datetime"

# Values of the action column that loaders attach to the next state.
INSERT = "insert"
UPDATE = "update"
EXPIRE = "expire"
REPLACE = "replace"
KEEP = "keep"
DELETE = "delete"
