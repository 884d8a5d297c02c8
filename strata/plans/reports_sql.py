"""Reference SQL for the reports and audits (see :mod:`strata.plans.reports`)."""

from strata.plans.duck import MAX_TS, MIN_TS, TICK, change_hash, clean_int, clean_text, key_hash, load_ts
from strata.plans.history_sql import CUSTOMER_HISTORY_SQL, ORDER_HISTORY_SQL
from strata.plans.staging_sql import PRODUCT_CHANGE, STAGE_WEB_REQUESTS_SQL
from strata.plans.star_sql import FACT_SQL, PRODUCT_DIM_SQL
from strata.plans.vault_sql import SAT_ERP_ARTICLE_LOAD_SQL, SAT_PRODUCT_VERSIONED_LOAD_SQL, SAT_STOCK_BITEMPORAL_LOAD_SQL

SHOP, SKU = clean_text("shop_code"), clean_text("sku")
ORDER_TIMES = "SELECT order_id, max(order_datetime) AS order_datetime FROM order_headers GROUP BY 1"

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT strftime(o.order_datetime, '%Y-%m') AS month, coalesce(d.category_path, 'unknown') AS category_path,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net_revenue, count(*) AS lines, count(DISTINCT f.order_id) AS orders
FROM ({FACT_SQL}) f JOIN ({ORDER_TIMES}) o USING (order_id)
LEFT JOIN ({PRODUCT_DIM_SQL}) d ON d.shop_code = f.shop_code AND d.sku = f.sku
GROUP BY 1, 2
"""

REVENUE_BY_CUSTOMER_CITY_AS_ORDERED_SQL = f"""
SELECT coalesce(c.city, 'unknown') AS city, count(*) AS orders, CAST(sum(h.total_price) AS DECIMAL(28,2)) AS order_value
FROM (SELECT * FROM ({ORDER_HISTORY_SQL}) x WHERE is_current) h
LEFT JOIN ({ORDER_TIMES}) o USING (order_id)
LEFT JOIN ({CUSTOMER_HISTORY_SQL}) c
  ON c.customer_no = CASE WHEN h.customer_no IS NOT NULL THEN {clean_text('h.customer_no')} END
 AND o.order_datetime BETWEEN c.valid_from AND c.valid_to
GROUP BY 1
"""

_STOCK_TIMELINE = f"""
SELECT hub_product, displayable_quantity,
       CASE WHEN row_number() OVER w = 1 THEN {MIN_TS} ELSE event_ts END AS valid_from,
       coalesce(lead(event_ts) OVER w - {TICK}, {MAX_TS}) AS valid_to
FROM ({SAT_STOCK_BITEMPORAL_LOAD_SQL}) s
WINDOW w AS (PARTITION BY hub_product ORDER BY event_ts, load_ts)
"""

STOCK_AT_ORDER_TIME_SQL = f"""
SELECT f.order_id, f.line_no, t.displayable_quantity AS stock_then, coalesce(t.displayable_quantity = 0, false) AS out_of_stock
FROM ({FACT_SQL}) f JOIN ({ORDER_TIMES}) o USING (order_id)
LEFT JOIN ({_STOCK_TIMELINE}) t
  ON t.hub_product = {key_hash(['f.shop_code', 'f.sku'])} AND o.order_datetime BETWEEN t.valid_from AND t.valid_to
"""

_PRODUCT_TIMELINE = f"""
SELECT hub_product, version, price,
       CASE WHEN version = 1 THEN {MIN_TS} ELSE load_ts END AS valid_from,
       coalesce(lead(load_ts) OVER (PARTITION BY hub_product ORDER BY load_ts) - {TICK}, {MAX_TS}) AS valid_to
FROM ({SAT_PRODUCT_VERSIONED_LOAD_SQL}) s
"""

ORDER_LINES_PRODUCT_VERSION_LOOKUP_SQL = f"""
SELECT f.order_id, f.line_no, CAST(coalesce(t.version, -1) AS INTEGER) AS product_version, t.price AS price_then
FROM ({FACT_SQL}) f LEFT JOIN ({ORDER_TIMES}) o USING (order_id)
LEFT JOIN ({_PRODUCT_TIMELINE}) t
  ON t.hub_product = {key_hash(['f.shop_code', 'f.sku'])} AND o.order_datetime BETWEEN t.valid_from AND t.valid_to
"""

SESSION_ATTRIBUTION_ORDERS_SQL = f"""
WITH sess AS (
  SELECT {clean_int('order_id')} AS order_id,
         min(CASE WHEN sid IS NOT NULL THEN {key_hash([SHOP, clean_int('sid')])} END) AS hub_session
  FROM order_headers GROUP BY 1),
eng AS (
  SELECT {key_hash([SHOP, clean_int('sid')])} AS hub_session,
         arg_min(lower(trim(search_engine)), ({load_ts()}, {clean_int('request_id')})) AS engine
  FROM web_requests WHERE trim(search_engine) <> '' GROUP BY 1)
SELECT CASE WHEN s.hub_session IS NULL THEN 'none' ELSE coalesce(e.engine, 'direct') END AS engine,
       count(*) AS orders, CAST(sum(h.total_price) AS DECIMAL(28,2)) AS order_value
FROM (SELECT * FROM ({ORDER_HISTORY_SQL}) x WHERE is_current) h
LEFT JOIN sess s USING (order_id) LEFT JOIN eng e USING (hub_session)
GROUP BY 1
"""

OPEN_ORDERS_BY_STATUS_SQL = f"""
WITH shop AS (
  SELECT {clean_int('order_id')} AS order_id, {SHOP} AS shop_code FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')} ORDER BY {load_ts()} DESC) = 1)
SELECT shop.shop_code, h.order_status, count(*) AS orders, CAST(sum(h.total_price) AS DECIMAL(28,2)) AS order_value
FROM (SELECT * FROM ({ORDER_HISTORY_SQL}) x WHERE is_current) h LEFT JOIN shop USING (order_id)
GROUP BY 1, 2
"""

ORDER_STATUS_DURATIONS_SQL = f"""
SELECT order_status, count(*) AS closed_versions,
       avg(epoch_us(valid_to + {TICK}) - epoch_us(load_ts)) / 3600000000.0 AS avg_hours,
       max(epoch_us(valid_to + {TICK}) - epoch_us(load_ts)) / 3600000000.0 AS max_hours
FROM ({ORDER_HISTORY_SQL}) h WHERE NOT is_current GROUP BY 1
"""

CUSTOMER_SEGMENT_SNAPSHOT_COUNTS_SQL = f"""
SELECT s.snapshot_ts, h.segment, count(*) AS customers
FROM snapshot_times s JOIN ({CUSTOMER_HISTORY_SQL}) h ON s.snapshot_ts BETWEEN h.valid_from AND h.valid_to
GROUP BY 1, 2
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
SELECT hub_product, count(*) FILTER (WHERE version > 1 AND price IS DISTINCT FROM prev_price) AS price_changes,
       (array_agg(price ORDER BY version))[1] AS first_price, (array_agg(price ORDER BY version DESC))[1] AS last_price
FROM (SELECT *, lag(price) OVER (PARTITION BY hub_product ORDER BY version) AS prev_price
      FROM ({SAT_PRODUCT_VERSIONED_LOAD_SQL}) s) t
GROUP BY 1 HAVING count(*) FILTER (WHERE version > 1 AND price IS DISTINCT FROM prev_price) > 0
"""

STOCK_OUT_HOURS_SQL = f"""
SELECT hub_product, sum(hours) AS zero_hours, count(*) AS intervals FROM (
  SELECT hub_product,
         (epoch_us(least(valid_to + {TICK}, TIMESTAMP '2026-05-01 00:00:00'))
          - epoch_us(greatest(valid_from, TIMESTAMP '2026-03-02 00:00:00'))) / 3600000000.0 AS hours
  FROM ({_STOCK_TIMELINE}) t WHERE displayable_quantity = 0 AND valid_to >= valid_from) z
WHERE hours > 0 GROUP BY 1
"""

DAILY_SEARCH_TRAFFIC_SQL = f"""
SELECT CAST(load_ts AS DATE) AS day, coalesce(nullif(lower(trim(search_engine)), ''), 'none') AS engine,
       count(*) AS requests, count(DISTINCT (shop_code, session_id)) AS sessions
FROM ({STAGE_WEB_REQUESTS_SQL.replace("WHERE load_ts > TIMESTAMP '2026-04-01 00:00:00'", "WHERE load_ts > " + MIN_TS)}) s
GROUP BY 1, 2
"""

TOP_SESSIONS_BY_REQUESTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, shop_code, session_id) AS INTEGER) AS rank, shop_code, session_id,
       rows, rows / (SELECT count(*) FROM web_requests) AS share
FROM (SELECT {SHOP} AS shop_code, {clean_int('sid')} AS session_id, count(*) AS rows FROM web_requests GROUP BY 1, 2) c
ORDER BY rows DESC, shop_code, session_id LIMIT 10
"""

LATE_STOCK_READINGS_SQL = f"""
SELECT shop_code, count(*) FILTER (WHERE delay > 86400000000) AS late_rows, count(*) AS all_rows,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT {SHOP} AS shop_code, epoch_us(dss_load_datetime) - epoch_us(dss_event_datetime) AS delay
      FROM (SELECT DISTINCT * FROM stock_levels) d) t
GROUP BY 1 HAVING count(*) FILTER (WHERE delay > 86400000000) > 0
"""

ORPHAN_ORDER_ROWS_SQL = """
SELECT 'line_without_header' AS kind, count(DISTINCT order_id) AS orders, count(*) AS rows
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'header_without_line', count(DISTINCT order_id), count(*)
FROM order_headers WHERE order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
"""

_TABLES = ["web_requests", "product_feed", "erp_articles", "stock_levels", "order_headers", "order_lines",
           "customer_accounts"]
DUPLICATE_DELIVERY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS repeated_rows,
       count(DISTINCT dss_load_datetime) FILTER (WHERE n > 1) AS deliveries_affected
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) g"""
    for t in _TABLES
)

AUDIT_NOT_NULL_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({c}) = '')" if text else "CAST(0 AS BIGINT)")
    + " AS blanks FROM web_requests"
    for c, text in [("shop_code", True), ("sid", False), ("request_id", False), ("dss_load_datetime", False),
                    ("dss_sequence_no", False), ("dss_record_source", True)]
)

AUDIT_UNIQUE_KEYS_SQL = """
SELECT order_id, line_no, count(*) AS rows, count(DISTINCT order_lines) AS distinct_rows,
       count(DISTINCT (quantity, unit_price, discount_amount, sku)) AS versions
FROM order_lines GROUP BY 1, 2 HAVING count(*) > 1
"""

AUDIT_CHANGE_HASH_SQL = f"""
SELECT count(*) AS rows_checked,
       count(*) FILTER (WHERE change_hash <> {change_hash(PRODUCT_CHANGE)}) AS mismatches,
       CAST(0 AS BIGINT) AS skipped
FROM ({SAT_PRODUCT_VERSIONED_LOAD_SQL}) s
"""

def _integrity(hist: str, key: str, target: str) -> str:
    return f"""
SELECT '{target}' AS target, count(*) AS keys, CAST(sum(n) AS BIGINT) AS rows,
       count(*) FILTER (WHERE cur <> 1) AS current_violations, CAST(sum(gaps) AS BIGINT) AS version_gaps,
       CAST(sum(breaks) AS BIGINT) AS interval_breaks
FROM (
  SELECT {key}, count(*) AS n, count(*) FILTER (WHERE is_current) AS cur,
         count(*) FILTER (WHERE version <> coalesce(pv + 1, 1)) AS gaps,
         count(*) FILTER (WHERE valid_to < valid_from OR (pt IS NOT NULL AND valid_from <> pt + {TICK})) AS breaks
  FROM (SELECT *, lag(version) OVER w AS pv, lag(valid_to) OVER w AS pt FROM ({hist}) h
        WINDOW w AS (PARTITION BY {key} ORDER BY version)) x
  GROUP BY 1) k
"""


HISTORY_INTEGRITY_CHECK_SQL = (
    _integrity(ORDER_HISTORY_SQL, "order_id", "order_history")
    + " UNION ALL "
    + _integrity(CUSTOMER_HISTORY_SQL, "customer_no", "customer_history")
)

FACT_OPEN_ORDERS_DAILY_SQL = f"""
WITH shop AS (
  SELECT {clean_int('order_id')} AS order_id, {SHOP} AS shop_code FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')} ORDER BY {load_ts()} DESC) = 1)
SELECT s.snapshot_ts, shop.shop_code, count(*) AS open_orders,
       CAST(coalesce(sum(h.total_price), 0) AS DECIMAL(28,2)) AS open_value
FROM snapshot_times s
JOIN ({ORDER_HISTORY_SQL}) h ON s.snapshot_ts BETWEEN h.valid_from AND h.valid_to
LEFT JOIN shop USING (order_id)
WHERE h.order_status IN ('new', 'paid', 'shipped')
GROUP BY 1, 2
"""

_CUSTOMER_SAT = f"""
SELECT hub_customer, load_ts FROM (
  SELECT *, lag(change_hash) OVER (PARTITION BY hub_customer ORDER BY load_ts) AS prev_hash FROM (
    SELECT DISTINCT {key_hash([clean_text('customer_no')])} AS hub_customer, {load_ts()} AS load_ts,
           {change_hash({'city': 'text', 'email': 'text', 'postal_code': 'text', 'segment': 'text'})} AS change_hash
    FROM customer_accounts) d) t
WHERE prev_hash IS NULL OR prev_hash <> change_hash
"""

POINT_IN_TIME_CUSTOMER_SQL = f"""
WITH hub AS (
  SELECT DISTINCT {key_hash([clean_text('customer_no')])} AS hub_customer FROM customer_accounts
  UNION SELECT DISTINCT {key_hash([clean_text('customer_no')])} FROM order_headers)
SELECT g.hub_customer, g.snapshot_ts,
  (SELECT max(load_ts) FROM ({_CUSTOMER_SAT}) s WHERE s.hub_customer = g.hub_customer AND s.load_ts <= g.snapshot_ts)
    AS customer_load_ts
FROM (SELECT hub_customer, snapshot_ts FROM hub CROSS JOIN snapshot_times) g
"""

_NEWEST_HEADER = f"""
SELECT {clean_int('order_id')} AS order_id, {SHOP} AS shop_code, order_datetime, currency FROM order_headers
QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')} ORDER BY {load_ts()} DESC) = 1
"""

_FIRST_MINUTE, _LAST_MINUTE = "TIMESTAMP '2026-03-02 00:00:00'", "TIMESTAMP '2026-04-30 23:59:00'"
ORDER_BACKLOG_PEAKS_SQL = f"""
WITH span AS (
  SELECT shop_code, greatest(date_trunc('minute', load_ts + INTERVAL 59999999 MICROSECOND), {_FIRST_MINUTE}) AS first,
         date_trunc('minute', least(valid_to, {_LAST_MINUTE})) AS last
  FROM ({ORDER_HISTORY_SQL}) h JOIN ({_NEWEST_HEADER}) s USING (order_id) WHERE order_status IN ('new', 'paid')),
step AS (
  SELECT shop_code, instant, sum(d) AS d FROM (
    SELECT shop_code, first AS instant, 1 AS d FROM span WHERE first <= last
    UNION ALL SELECT shop_code, last + INTERVAL 1 MINUTE, -1 FROM span WHERE first <= last) x GROUP BY 1, 2),
waiting AS (
  SELECT shop_code, instant, sum(coalesce(d, 0)) OVER (PARTITION BY shop_code ORDER BY instant) AS orders
  FROM (SELECT DISTINCT shop_code FROM step) s
  CROSS JOIN (SELECT unnest(generate_series({_FIRST_MINUTE}, {_LAST_MINUTE}, INTERVAL 1 MINUTE)) AS instant) m
  LEFT JOIN step USING (shop_code, instant))
SELECT CAST(instant AS DATE) AS day, shop_code, CAST(max(orders) AS BIGINT) AS peak_orders,
       arg_min(instant, (-orders, instant)) AS peak_at, sum(orders) / 1440.0 AS average_orders
FROM waiting GROUP BY 1, 2 HAVING max(orders) > 0
"""

SUPPLIER_PROFIT_MONTHLY_SQL = f"""
WITH line AS (
  SELECT {clean_int('order_id')} AS order_id, {key_hash([SHOP, SKU])} AS hub_product, quantity,
         quantity * unit_price - discount_amount AS net_amount
  FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')}, {clean_int('line_no')} ORDER BY {load_ts()} DESC) = 1),
article AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN {MIN_TS} ELSE load_ts END AS since,
         coalesce(lead(load_ts) OVER w - {TICK}, {MAX_TS}) AS until
  FROM ({SAT_ERP_ARTICLE_LOAD_SQL}) s WINDOW w AS (PARTITION BY hub_product ORDER BY load_ts))
SELECT strftime(order_datetime, '%Y-%m') AS month, currency, coalesce(supplier_code, 'unknown') AS supplier_code,
       count(*) AS lines, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(net_amount - quantity * purchase_price) AS DECIMAL(38,4)) AS profit,
       count(*) FILTER (WHERE net_amount - quantity * purchase_price IS NULL) AS uncosted_lines
FROM line JOIN ({_NEWEST_HEADER}) o USING (order_id)
LEFT JOIN article a ON a.hub_product = line.hub_product AND o.order_datetime BETWEEN a.since AND a.until
GROUP BY 1, 2, 3
"""

STOCK_RESTATEMENT_DAILY_SQL = f"""
WITH reading AS (
  SELECT DISTINCT {SHOP} AS shop_code, {SKU} AS sku, dss_event_datetime AS event_ts, {load_ts()} AS load_ts, displayable_quantity
  FROM stock_levels),
known AS (
  SELECT snapshot_ts, shop_code, sku,
         (array_agg(displayable_quantity ORDER BY event_ts DESC, load_ts DESC))[1] AS restated,
         (array_agg(displayable_quantity ORDER BY event_ts DESC, load_ts DESC) FILTER (WHERE load_ts <= snapshot_ts))[1] AS reported
  FROM snapshot_times JOIN reading ON event_ts <= snapshot_ts GROUP BY 1, 2, 3)
SELECT snapshot_ts, shop_code, count(*) AS products, CAST(sum(reported) AS BIGINT) AS units_reported,
       CAST(sum(restated) AS BIGINT) AS units_restated, count(*) FILTER (WHERE restated IS DISTINCT FROM reported) AS changed_products
FROM known GROUP BY 1, 2
"""

SQL = {
    "fact_open_orders_daily": FACT_OPEN_ORDERS_DAILY_SQL,
    "point_in_time_customer": POINT_IN_TIME_CUSTOMER_SQL,
    "history_integrity_check": HISTORY_INTEGRITY_CHECK_SQL,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH_SQL,
    "revenue_by_customer_city_as_ordered": REVENUE_BY_CUSTOMER_CITY_AS_ORDERED_SQL,
    "stock_at_order_time": STOCK_AT_ORDER_TIME_SQL,
    "order_lines_product_version_lookup": ORDER_LINES_PRODUCT_VERSION_LOOKUP_SQL,
    "session_attribution_orders": SESSION_ATTRIBUTION_ORDERS_SQL,
    "open_orders_by_status": OPEN_ORDERS_BY_STATUS_SQL,
    "order_status_durations": ORDER_STATUS_DURATIONS_SQL,
    "customer_segment_snapshot_counts": CUSTOMER_SEGMENT_SNAPSHOT_COUNTS_SQL,
    "product_price_changes": PRODUCT_PRICE_CHANGES_SQL,
    "stock_out_hours": STOCK_OUT_HOURS_SQL,
    "daily_search_traffic": DAILY_SEARCH_TRAFFIC_SQL,
    "top_sessions_by_requests": TOP_SESSIONS_BY_REQUESTS_SQL,
    "late_stock_readings": LATE_STOCK_READINGS_SQL,
    "orphan_order_rows": ORPHAN_ORDER_ROWS_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "audit_not_null_landing": AUDIT_NOT_NULL_LANDING_SQL,
    "audit_unique_keys": AUDIT_UNIQUE_KEYS_SQL,
    "audit_change_hash": AUDIT_CHANGE_HASH_SQL,
    "order_backlog_peaks": ORDER_BACKLOG_PEAKS_SQL,
    "supplier_profit_monthly": SUPPLIER_PROFIT_MONTHLY_SQL,
    "stock_restatement_daily": STOCK_RESTATEMENT_DAILY_SQL,
}
