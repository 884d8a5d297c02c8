"""Reference SQL for the type 2 history jobs (see :mod:`strata.plans.history`)."""

from strata.plans.duck import MAX_TS, MIN_TS, TICK, change_hash, clean_int, clean_text, load_ts, ts_text

ORDER_CHANGE = {"customer_no": "text", "order_status": "text", "payment_method": "text", "total_price": "num"}
CUSTOMER_CHANGE = {"city": "text", "email": "text", "postal_code": "text", "segment": "text"}
SPLIT = "TIMESTAMP '2026-04-01 00:00:00'"
RUN_2 = "TIMESTAMP '2026-05-01 06:00:00'"


def _history(rows: str, key: str, payload: str, first_from: str = MIN_TS) -> str:
    """One-pass type 2 history: condensed rows, versions and closed intervals."""
    return f"""
SELECT {key}, CAST(version AS INTEGER) AS version, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY {key} ORDER BY version) - {TICK}, {MAX_TS}) AS valid_to,
       lead(valid_from) OVER (PARTITION BY {key} ORDER BY version) IS NULL AS is_current,
       load_ts, {payload}, change_hash
FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY load_ts) AS version,
         CASE WHEN row_number() OVER (PARTITION BY {key} ORDER BY load_ts) = 1 THEN {first_from} ELSE load_ts END
           AS valid_from
  FROM (
    SELECT *, lag(change_hash) OVER (PARTITION BY {key} ORDER BY load_ts) AS prev_hash
    FROM (SELECT DISTINCT * FROM ({rows}) d) r) f
  WHERE prev_hash IS NULL OR prev_hash <> change_hash) k
"""


def _order_rows(where: str = "true") -> str:
    return f"""
SELECT {clean_int('order_id')} AS order_id, {load_ts()} AS load_ts, customer_no, order_status, payment_method,
       total_price, {change_hash(ORDER_CHANGE)} AS change_hash
FROM order_headers WHERE {where}
"""


ORDER_PAYLOAD = "customer_no, order_status, payment_method, total_price"


def order_history(where: str = "true") -> str:
    """Order history over the header rows that meet a condition."""
    return _history(_order_rows(where), "order_id", ORDER_PAYLOAD)


ORDER_HISTORY_SQL = order_history()
ORDER_HISTORY_LOAD_1_SQL = order_history(f"dss_load_datetime < {SPLIT}")


def _as_text(hist: str, cols: str) -> str:
    return f"""
SELECT {cols.replace('valid_from', ts_text('valid_from') + ' AS valid_from').replace('valid_to', ts_text('valid_to') + ' AS valid_to')}
FROM ({hist}) h
"""


HISTORY_ORDER_HEADERS_LOAD_SQL = _as_text(
    ORDER_HISTORY_SQL,
    "order_id, version, valid_from, valid_to, is_current, load_ts, customer_no, order_status, payment_method, "
    "total_price, change_hash",
)

HISTORY_INCREMENTAL_RERUN_SQL = _as_text(
    ORDER_HISTORY_SQL, "order_id, version, valid_from, valid_to, is_current, load_ts, order_status, change_hash"
)

_CUSTOMER_ROWS = f"""
SELECT {clean_text('customer_no')} AS customer_no, {load_ts()} AS load_ts, email, postal_code, city, segment,
       {change_hash(CUSTOMER_CHANGE)} AS change_hash
FROM customer_accounts
"""
CUSTOMER_HISTORY_SQL = _history(_CUSTOMER_ROWS, "customer_no", "email, postal_code, city, segment",
                                "TIMESTAMP '2026-03-01 00:00:00'")

HISTORY_CUSTOMER_ACCOUNTS_LOAD_SQL = _as_text(
    CUSTOMER_HISTORY_SQL,
    "customer_no, version, valid_from, valid_to, is_current, load_ts, email, postal_code, city, segment, change_hash",
)

PENDING_HISTORY_BATCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY load_ts) AS batch_no, load_ts, rows FROM (
  SELECT {load_ts()} AS load_ts, count(*) AS rows FROM order_headers
  WHERE {load_ts()} >= (SELECT max(load_ts) FROM ({ORDER_HISTORY_LOAD_1_SQL}) h)
  GROUP BY 1) b
"""

HISTORY_CHANGE_FLAGS_SQL = f"""
SELECT order_id, load_ts, change_hash,
       lag(change_hash) OVER w IS NULL OR lag(change_hash) OVER w <> change_hash AS hash_changed,
       lag(load_ts) OVER w IS NULL OR lag(load_ts) OVER w <> load_ts AS time_changed
FROM (SELECT DISTINCT * FROM ({_order_rows()}) d) r
WINDOW w AS (PARTITION BY order_id ORDER BY load_ts)
"""

HISTORY_ORDER_CURRENT_SQL = f"""
SELECT order_id, version, {ts_text('valid_from')} AS valid_from, order_status, customer_no, total_price
FROM ({ORDER_HISTORY_SQL}) h WHERE is_current
"""

HISTORY_EXPIRED_IN_LOAD2_SQL = f"""
SELECT f.order_id, f.version, {ts_text('f.valid_to')} AS valid_to, {RUN_2} AS updated_at
FROM ({ORDER_HISTORY_LOAD_1_SQL}) a JOIN ({ORDER_HISTORY_SQL}) f ON a.order_id = f.order_id AND a.version = f.version
WHERE a.is_current AND NOT f.is_current
"""

CUSTOMER_HISTORY_AS_OF_SQL = f"""
SELECT customer_no, version, city, segment, email FROM ({CUSTOMER_HISTORY_SQL}) h
WHERE valid_from <= TIMESTAMP '2026-04-15 12:00:00' AND TIMESTAMP '2026-04-15 12:00:00' <= valid_to
"""

DIM_CUSTOMER_TYPE2_VIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_no, version) AS customer_version_key, customer_no, version,
       {ts_text('valid_from')} AS valid_from, {ts_text('valid_to')} AS valid_to, is_current, city, segment, email
FROM ({CUSTOMER_HISTORY_SQL}) h
"""

ORDERS_CUSTOMER_VERSION_SQL = f"""
WITH o AS (
  SELECT {clean_int('order_id')} AS order_id,
         CASE WHEN customer_no IS NOT NULL THEN {clean_text('customer_no')} END AS customer_no, order_datetime
  FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')} ORDER BY {load_ts()} DESC) = 1),
d AS (SELECT row_number() OVER (ORDER BY customer_no, version) AS customer_version_key, * FROM ({CUSTOMER_HISTORY_SQL}) h)
SELECT o.order_id, o.customer_no, o.order_datetime, coalesce(d.customer_version_key, -1) AS customer_version_key
FROM o LEFT JOIN d ON d.customer_no = o.customer_no AND o.order_datetime BETWEEN d.valid_from AND d.valid_to
"""

SQL = {
    "orders_customer_version": ORDERS_CUSTOMER_VERSION_SQL,
    "dim_customer_type2_view": DIM_CUSTOMER_TYPE2_VIEW_SQL,
    "history_order_headers_load": HISTORY_ORDER_HEADERS_LOAD_SQL,
    "history_incremental_rerun": HISTORY_INCREMENTAL_RERUN_SQL,
    "history_customer_accounts_load": HISTORY_CUSTOMER_ACCOUNTS_LOAD_SQL,
    "pending_history_batches": PENDING_HISTORY_BATCHES_SQL,
    "history_change_flags": HISTORY_CHANGE_FLAGS_SQL,
    "history_order_current": HISTORY_ORDER_CURRENT_SQL,
    "history_expired_in_load2": HISTORY_EXPIRED_IN_LOAD2_SQL,
    "customer_history_as_of": CUSTOMER_HISTORY_AS_OF_SQL,
}
