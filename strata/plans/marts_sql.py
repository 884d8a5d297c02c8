"""Reference SQL for the marts (see :mod:`strata.plans.marts`)."""

from strata.plans.duck import MAX_TS, MIN_TS, TICK, clean_int, clean_text, key_hash, load_ts, ts_text
from strata.plans.history_sql import ORDER_HISTORY_LOAD_1_SQL, ORDER_HISTORY_SQL
from strata.plans.star_sql import DIM_CUSTOMER_LOAD_SQL, DIM_SHOP_LOAD_SQL
from strata.plans.vault_sql import (
    HUB_CUSTOMER_LOAD_SQL,
    LINK_ORDER_CUSTOMER_LOAD_SQL,
    RUN_1,
    RUN_2,
    SAT_CUSTOMER_LOAD_SQL,
    SAT_ERP_ARTICLE_LOAD_SQL,
    SAT_PRODUCT_TIMELINE_SQL,
    SAT_REQUEST_LOAD_SQL,
    STOCK_EVENT_TIMELINE_SQL,
)

SHOP, SID = clean_text("shop_code"), clean_int("sid")



def _stamps(key: str) -> str:
    """Stamps of a row `b` after both runs, where `a` is the row of the same key after run 1."""
    return f"""
CASE WHEN a.{key} IS NULL THEN {RUN_2} ELSE {RUN_1} END AS created_at,
CASE WHEN a IS NOT DISTINCT FROM b THEN {RUN_1} ELSE {RUN_2} END AS updated_at
"""


def _milestones(history: str) -> str:
    reached = ", ".join(
        f"min(load_ts) FILTER (WHERE order_status = '{s}') AS {s}_at"
        for s in ("new", "paid", "shipped", "delivered", "returned", "cancelled")
    )
    return f"SELECT order_id, max(order_status) FILTER (WHERE is_current) AS order_status, {reached} FROM ({history}) h GROUP BY 1"


FACT_ORDER_LIFECYCLE_LOAD_SQL = f"""
SELECT b.*, epoch_us(b.delivered_at) / 3600000000.0 - epoch_us(b.new_at) / 3600000000.0 AS hours_to_delivery, {_stamps('order_id')}
FROM ({_milestones(ORDER_HISTORY_SQL)}) b LEFT JOIN ({_milestones(ORDER_HISTORY_LOAD_1_SQL)}) a ON a.order_id = b.order_id
"""


def _sessions(where: str) -> str:
    return f"""
SELECT r.*, (SELECT count(DISTINCT order_id) FROM order_headers
             WHERE {where} AND {SHOP} = r.shop_code AND {SID} = r.session_id) AS orders
FROM (
  SELECT shop_code, session_id, count(*) AS requests, CAST(sum(times) AS BIGINT) AS hits,
         (array_agg(url ORDER BY request_id) FILTER (WHERE request_id <> -1))[1] AS entry_url
  FROM (SELECT {SHOP} AS shop_code, {SID} AS session_id, {clean_int('request_id')} AS request_id, times, url
        FROM web_requests WHERE {where} AND {SID} <> -1
        QUALIFY row_number() OVER (PARTITION BY {SHOP}, {SID}, {clean_int('request_id')} ORDER BY {load_ts()} DESC) = 1) n
  GROUP BY 1, 2) r
"""


FACT_WEB_SESSIONS_LOAD_SQL = f"""
SELECT b.*, {_stamps('session_id')} FROM ({_sessions('true')}) b
LEFT JOIN ({_sessions("dss_load_datetime < TIMESTAMP '2026-04-01 00:00:00'")}) a
  ON a.shop_code = b.shop_code AND a.session_id = b.session_id
"""

CUSTOMER_VALUE_MART_SQL = f"""
WITH link AS (SELECT order_id, customer_no FROM ({LINK_ORDER_CUSTOMER_LOAD_SQL}) l),
header AS (SELECT {clean_int('order_id')} AS order_id, order_datetime, {SID} AS sid, {key_hash([SHOP, SID])} AS hub_session
           FROM order_headers),
value AS (
  SELECT link.customer_no, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(28,2)) AS order_value
  FROM link JOIN ({ORDER_HISTORY_SQL}) h ON h.order_id = link.order_id AND h.is_current GROUP BY 1),
seen AS (
  SELECT customer_no, min(order_datetime) AS first_order_at, max(order_datetime) AS last_order_at,
         count(DISTINCT hub_session) FILTER (WHERE sid <> -1) AS web_sessions
  FROM link JOIN header USING (order_id) GROUP BY 1),
now AS (SELECT hub_customer, city, segment FROM ({SAT_CUSTOMER_LOAD_SQL}) s
        QUALIFY row_number() OVER (PARTITION BY hub_customer ORDER BY load_ts DESC) = 1)
SELECT c.hub_customer, c.customer_no, city, segment, coalesce(orders, 0) AS orders, order_value, first_order_at, last_order_at,
       coalesce(web_sessions, 0) AS web_sessions
FROM ({HUB_CUSTOMER_LOAD_SQL}) c LEFT JOIN now USING (hub_customer) LEFT JOIN value USING (customer_no)
LEFT JOIN seen USING (customer_no)
"""

LATE_REQUEST_ROWS_REPORT_SQL = f"""
WITH matched AS (
  SELECT DISTINCT a.stored_at, w.dss_load_datetime AS landed, w.dss_sequence_no, {load_ts('w.dss_load_datetime', 'w.dss_sequence_no')} AS load_ts,
         {key_hash([clean_text('w.shop_code'), clean_int('w.sid'), clean_int('w.request_id')])} AS hub_request
  FROM web_requests w JOIN request_arrivals a USING (dss_load_datetime, dss_sequence_no)),
delivery AS (SELECT stored_at, max(landed) AS newest FROM matched GROUP BY 1),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM delivery d WHERE d.stored_at < m.stored_at AND d.newest > m.landed) AS late FROM matched m)
SELECT CAST(stored_at AS DATE) AS day, count(*) AS stored_rows, count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE late AND s.hub_request IS NOT NULL) AS satellite_rows
FROM marked m LEFT JOIN (SELECT DISTINCT hub_request, load_ts FROM ({SAT_REQUEST_LOAD_SQL}) x) s
  ON s.hub_request = m.hub_request AND s.load_ts = m.load_ts
GROUP BY 1
"""

def _baskets(where: str) -> str:
    return f"""
SELECT h.order_id, coalesce(c.customer_key, -1) AS customer_key, CAST(coalesce(s.shop_key, -1) AS INT) AS shop_key, h.order_status,
       count(l.line_no) AS line_count, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price - l.discount_amount) AS DECIMAL(28,2)) AS net_amount,
       greatest(max(h.load_ts), coalesce(max(l.load_ts), max(h.load_ts))) AS load_ts
FROM (SELECT {clean_int('order_id')} AS order_id, {clean_text('customer_no')} AS customer_no, {SHOP} AS shop_code, order_status,
             {load_ts()} AS load_ts
      FROM order_headers WHERE {where}
      QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')} ORDER BY {load_ts()} DESC) = 1) h
LEFT JOIN (SELECT {clean_int('order_id')} AS order_id, {clean_int('line_no')} AS line_no, quantity, unit_price, discount_amount,
                  {load_ts()} AS load_ts
           FROM order_lines WHERE {where}
           QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')}, {clean_int('line_no')} ORDER BY {load_ts()} DESC) = 1) l
  ON l.order_id = h.order_id
LEFT JOIN ({DIM_CUSTOMER_LOAD_SQL}) c ON c.customer_no = h.customer_no
LEFT JOIN ({DIM_SHOP_LOAD_SQL}) s ON upper(s.shop_code) = h.shop_code
GROUP BY ALL"""


FACT_ORDER_BASKETS_LOAD_SQL = f"""
WITH a AS ({_baskets("dss_load_datetime < TIMESTAMP '2026-04-01 00:00:00'")}), b AS ({_baskets('true')}),
joined AS (
  SELECT b.*, a.load_ts AS old_ts, a.order_id IS NOT NULL AS stored,
         (a.customer_key, a.shop_key, a.order_status, a.line_count, a.units, a.net_amount) IS NOT DISTINCT FROM
         (b.customer_key, b.shop_key, b.order_status, b.line_count, b.units, b.net_amount) AS same
  FROM b LEFT JOIN a ON a.order_id = b.order_id)
SELECT order_id, customer_key, shop_key, order_status, line_count, units, net_amount,
       CASE WHEN stored AND same THEN old_ts ELSE load_ts END AS load_ts,
       CASE WHEN stored THEN {RUN_1} ELSE {RUN_2} END AS created_at,
       CASE WHEN stored AND same THEN {RUN_1} ELSE {RUN_2} END AS updated_at
FROM joined
"""

PRODUCT_MARGIN_TIMELINE_SQL = f"""
WITH price AS (SELECT hub_product, valid_from, valid_to, price FROM ({SAT_PRODUCT_TIMELINE_SQL}) p),
cost AS (
  SELECT hub_product, purchase_price,
         {ts_text(f"CASE WHEN lag(load_ts) OVER w IS NULL THEN {MIN_TS} ELSE load_ts END")} AS valid_from,
         {ts_text(f"coalesce(lead(load_ts) OVER w - {TICK}, {MAX_TS})")} AS valid_to
  FROM ({SAT_ERP_ARTICLE_LOAD_SQL}) s WINDOW w AS (PARTITION BY hub_product ORDER BY load_ts)),
pairs AS (
  SELECT p.hub_product, greatest(p.valid_from, c.valid_from) AS valid_from, least(p.valid_to, c.valid_to) AS valid_to, price, purchase_price
  FROM price p JOIN cost c ON c.hub_product = p.hub_product AND c.valid_from <= p.valid_to AND p.valid_from <= c.valid_to),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY hub_product ORDER BY valid_from)
            - row_number() OVER (PARTITION BY hub_product, price, purchase_price ORDER BY valid_from) AS run
  FROM pairs)
SELECT hub_product, min(valid_from) AS valid_from, max(valid_to) AS valid_to, price, purchase_price,
       CAST(price - purchase_price AS DECIMAL(21,4)) AS margin
FROM runs GROUP BY hub_product, price, purchase_price, run
"""

STOCK_VALUE_BY_SUPPLIER_DAILY_SQL = f"""
WITH article AS (
  SELECT {key_hash([SHOP, clean_text('sku')])} AS hub_product, supplier_code, is_blocked, purchase_price FROM erp_articles
  QUALIFY row_number() OVER (PARTITION BY hub_product ORDER BY {load_ts()} DESC) = 1)
SELECT snapshot_ts, coalesce(supplier_code, 'unknown') AS supplier_code, coalesce(is_blocked, false) AS is_blocked,
       count(*) AS products, CAST(sum(displayable_quantity) AS BIGINT) AS units,
       CAST(sum(displayable_quantity * purchase_price) AS DECIMAL(38,4)) AS stock_value
FROM snapshot_times
JOIN ({STOCK_EVENT_TIMELINE_SQL}) t ON {ts_text('snapshot_ts')} BETWEEN t.valid_from AND t.valid_to
LEFT JOIN article USING (hub_product)
GROUP BY 1, 2, 3
"""

SQL = {
    "fact_order_baskets_load": FACT_ORDER_BASKETS_LOAD_SQL,
    "product_margin_timeline": PRODUCT_MARGIN_TIMELINE_SQL,
    "stock_value_by_supplier_daily": STOCK_VALUE_BY_SUPPLIER_DAILY_SQL,
    "customer_value_mart": CUSTOMER_VALUE_MART_SQL,
    "fact_order_lifecycle_load": FACT_ORDER_LIFECYCLE_LOAD_SQL,
    "fact_web_sessions_load": FACT_WEB_SESSIONS_LOAD_SQL,
    "late_request_rows_report": LATE_REQUEST_ROWS_REPORT_SQL,
}
