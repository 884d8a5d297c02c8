"""Reference SQL for the Data Vault jobs (see :mod:`strata.plans.vault`).

Loads in several runs are restated as one pass over all rows, which is what
the runs of each job add up to.
"""

from strata.plans.duck import MAX_TS, MIN_TS, TICK, change_hash, clean_int, clean_text, key_hash, load_ts, ts_text
from strata.plans.staging_sql import PRODUCT_CHANGE, REQUEST_CHANGE

RUN_1 = "TIMESTAMP '2026-04-01 06:00:00'"
RUN_2 = "TIMESTAMP '2026-05-01 06:00:00'"
SHOP, SKU = clean_text("shop_code"), clean_text("sku")
HUB_PRODUCT = key_hash([SHOP, SKU])


def _first_seen(rows: str, keys: str, cols: str, tie: str = "record_source") -> str:
    return f"""
SELECT {cols} FROM ({rows}) r
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY load_ts, {tie}) = 1
"""


HUB_SESSION_LOAD_SQL = _first_seen(
    f"SELECT {key_hash([SHOP, clean_int('sid')])} AS hub_session, {SHOP} AS shop_code, {clean_int('sid')} AS session_id,"
    f" {load_ts()} AS load_ts, dss_record_source AS record_source FROM web_requests",
    "hub_session", "hub_session, shop_code, session_id, load_ts, record_source",
)

HUB_PRODUCT_LOAD_SQL = f"""
WITH rows AS (
  SELECT {HUB_PRODUCT} AS hub_product, {SHOP} AS shop_code, {SKU} AS sku, {load_ts()} AS load_ts,
         dss_record_source AS record_source, 1 AS run FROM product_feed
  UNION ALL
  SELECT {HUB_PRODUCT}, {SHOP}, {SKU}, {load_ts()}, dss_record_source, 2 FROM erp_articles),
first AS (
  SELECT *, min(run) OVER (PARTITION BY hub_product) AS first_run FROM rows
  QUALIFY row_number() OVER (PARTITION BY hub_product ORDER BY load_ts, run) = 1)
SELECT hub_product, shop_code, sku, load_ts, record_source,
       CASE WHEN first_run = 1 THEN {RUN_1} ELSE {RUN_2} END AS created_at,
       CASE WHEN run = 2 THEN {RUN_2} ELSE {RUN_1} END AS updated_at
FROM first
"""

HUB_CUSTOMER_LOAD_SQL = f"""
SELECT hub_customer, customer_no, load_ts, record_source FROM (
  SELECT {key_hash([clean_text('customer_no')])} AS hub_customer, {clean_text('customer_no')} AS customer_no,
         {load_ts()} AS load_ts, dss_record_source AS record_source, 1 AS run FROM customer_accounts
  UNION ALL
  SELECT {key_hash([clean_text('customer_no')])}, {clean_text('customer_no')}, {load_ts()}, dss_record_source, 2
  FROM order_headers) r
QUALIFY row_number() OVER (PARTITION BY hub_customer ORDER BY load_ts, run) = 1
"""

HUB_ORDER_LOAD_SQL = f"""
SELECT hub_order, order_id, load_ts, record_source FROM (
  SELECT {key_hash([clean_int('order_id')])} AS hub_order, {clean_int('order_id')} AS order_id, {load_ts()} AS load_ts,
         dss_record_source AS record_source, 1 AS run FROM order_headers
  UNION ALL
  SELECT {key_hash([clean_int('order_id')])}, {clean_int('order_id')}, {load_ts()}, dss_record_source, 2 FROM order_lines
) r
QUALIFY row_number() OVER (PARTITION BY hub_order ORDER BY load_ts, run) = 1
"""

LINK_ORDER_PRODUCT_LOAD_SQL = _first_seen(
    f"SELECT {key_hash([clean_int('order_id'), SHOP, SKU])} AS link_order_product,"
    f" {key_hash([clean_int('order_id')])} AS hub_order, {HUB_PRODUCT} AS hub_product,"
    f" {load_ts()} AS load_ts, dss_record_source AS record_source FROM order_lines",
    "link_order_product", "link_order_product, hub_order, hub_product, load_ts, record_source",
)

LINK_ORDER_CUSTOMER_LOAD_SQL = _first_seen(
    f"SELECT {key_hash([clean_int('order_id'), clean_text('customer_no')])} AS link_order_customer,"
    f" {clean_int('order_id')} AS order_id, {clean_text('customer_no')} AS customer_no,"
    f" {load_ts()} AS load_ts, dss_record_source AS record_source FROM order_headers",
    "link_order_customer", "link_order_customer, order_id, customer_no, load_ts, record_source",
)

LINK_ORDER_SESSION_LOAD_SQL = _first_seen(
    f"SELECT {key_hash([clean_int('order_id'), SHOP, clean_int('sid')])} AS link_order_session,"
    f" {key_hash([clean_int('order_id')])} AS hub_order, {key_hash([SHOP, clean_int('sid')])} AS hub_session,"
    f" {load_ts()} AS load_ts, dss_record_source AS record_source FROM order_headers",
    "link_order_session", "link_order_session, hub_order, hub_session, load_ts, record_source",
)

LINK_PRODUCT_WAREHOUSE_LOAD_SQL = _first_seen(
    f"SELECT {key_hash([SHOP, SKU, clean_text('warehouse_code')])} AS link_product_warehouse,"
    f" {HUB_PRODUCT} AS hub_product, {clean_text('warehouse_code')} AS warehouse_code,"
    f" {load_ts()} AS load_ts, dss_record_source AS record_source FROM stock_levels",
    "link_product_warehouse", "link_product_warehouse, hub_product, warehouse_code, load_ts, record_source",
)

HUB_KEY_COLLISION_CHECK_SQL = f"""
SELECT hub_product, count(DISTINCT (shop_code, sku)) AS distinct_keys, count(*) AS rows
FROM ({HUB_PRODUCT_LOAD_SQL}) h GROUP BY hub_product HAVING count(DISTINCT (shop_code, sku)) > 1 OR count(*) > 1
"""


def _condensed(rows: str, key: str, cols: str) -> str:
    """Rows whose change hash differs from the previous row's, per key by load time."""
    return f"""
SELECT {cols} FROM (
  SELECT *, lag(change_hash) OVER (PARTITION BY {key} ORDER BY load_ts) AS prev_hash
  FROM (SELECT DISTINCT * FROM ({rows}) d) r) t
WHERE prev_hash IS NULL OR prev_hash <> change_hash
"""


_REQUEST_ROWS = f"""
SELECT {key_hash([SHOP, clean_int('sid'), clean_int('request_id')])} AS hub_request, {load_ts()} AS load_ts,
       dss_record_source AS record_source, {change_hash(REQUEST_CHANGE)} AS change_hash,
       times, referrer, url, search_engine
FROM web_requests
"""
REQUEST_COLS = "hub_request, load_ts, record_source, change_hash, times, referrer, url, search_engine"
SAT_REQUEST_LOAD_SQL = _condensed(_REQUEST_ROWS, "hub_request", REQUEST_COLS)

ERP_CHANGE = {"article_name": "text", "is_blocked": "bool", "purchase_price": "num", "supplier_code": "text",
              "weight_grams": "num"}
SAT_ERP_ARTICLE_LOAD_SQL = _condensed(
    f"SELECT {HUB_PRODUCT} AS hub_product, {load_ts()} AS load_ts, dss_record_source AS record_source,"
    f" {change_hash(ERP_CHANGE)} AS change_hash, article_name, supplier_code, purchase_price, weight_grams,"
    f" is_blocked FROM erp_articles",
    "hub_product",
    "hub_product, load_ts, record_source, change_hash, article_name, supplier_code, purchase_price, weight_grams,"
    " is_blocked",
)

CUSTOMER_CHANGE = {"city": "text", "email": "text", "postal_code": "text", "segment": "text"}
SAT_CUSTOMER_LOAD_SQL = _condensed(
    f"SELECT {key_hash([clean_text('customer_no')])} AS hub_customer, {load_ts()} AS load_ts,"
    f" dss_record_source AS record_source, {change_hash(CUSTOMER_CHANGE)} AS change_hash, email, postal_code, city,"
    f" segment FROM customer_accounts",
    "hub_customer", "hub_customer, load_ts, record_source, change_hash, email, postal_code, city, segment",
)

_PRODUCT_ROWS = f"""
SELECT {HUB_PRODUCT} AS hub_product, {load_ts()} AS load_ts, dss_record_source AS record_source,
       {change_hash(PRODUCT_CHANGE)} AS change_hash, product_name, brand, category_path, price, is_listed
FROM product_feed
"""
SAT_PRODUCT_VERSIONED_LOAD_SQL = f"""
SELECT hub_product, load_ts, load_ts AS valid_from,
       CAST(row_number() OVER (PARTITION BY hub_product ORDER BY load_ts) AS INTEGER) AS version,
       record_source, change_hash, product_name, brand, category_path, price, is_listed
FROM ({_condensed(_PRODUCT_ROWS, 'hub_product', '*')}) c
"""

_STOCK_ROWS = f"""
SELECT {HUB_PRODUCT} AS hub_product, {load_ts()} AS load_ts, dss_event_datetime AS event_ts,
       dss_record_source AS record_source,
       {change_hash({'displayable_quantity': 'num', 'warehouse_code': 'text'})} AS change_hash,
       displayable_quantity, warehouse_code
FROM stock_levels
"""
STOCK_COLS = "hub_product, load_ts, event_ts, record_source, change_hash, displayable_quantity, warehouse_code"
SAT_STOCK_BITEMPORAL_LOAD_SQL = f"""
SELECT {STOCK_COLS} FROM (
  SELECT *, lag(change_hash) OVER (PARTITION BY hub_product ORDER BY load_ts) AS pl_hash,
         lag(change_hash) OVER (PARTITION BY hub_product ORDER BY event_ts, load_ts) AS pe_hash,
         lag(event_ts) OVER (PARTITION BY hub_product ORDER BY event_ts, load_ts) AS pe_ts
  FROM (SELECT DISTINCT * FROM ({_STOCK_ROWS}) d) r) t
WHERE pl_hash IS NULL OR pl_hash <> change_hash OR pe_ts IS NULL OR (pe_ts <> event_ts AND pe_hash <> change_hash)
"""

STREAM_STOCK_SATELLITE_SQL = f"""
SELECT hub_product, load_ts, event_ts, change_hash, displayable_quantity, warehouse_code
FROM ({_condensed(_STOCK_ROWS, 'hub_product', '*')}) c
"""

_LINK_ROWS = f"""
SELECT DISTINCT {key_hash([SHOP, SKU, clean_text('warehouse_code')])} AS link_product_warehouse,
       {HUB_PRODUCT} AS hub_product, dss_event_datetime AS event_ts, {load_ts()} AS load_ts,
       dss_record_source AS record_source
FROM stock_levels
"""
SAT_PRODUCT_WAREHOUSE_EFFECTIVITY_LOAD_SQL = f"""
SELECT link_product_warehouse, hub_product, event_ts, load_ts, record_source FROM (
  SELECT *, row_number() OVER (PARTITION BY link_product_warehouse ORDER BY load_ts) AS link_pos,
         lag(event_ts) OVER (PARTITION BY hub_product ORDER BY event_ts, load_ts) AS pe_ts,
         lag(link_product_warehouse) OVER (PARTITION BY hub_product ORDER BY event_ts, load_ts) AS pe_link
  FROM ({_LINK_ROWS}) r) t
WHERE link_pos = 1 OR pe_ts IS NULL OR (pe_ts <> event_ts AND pe_link <> link_product_warehouse)
"""

SAT_PRODUCT_CURRENT_SQL = f"""
SELECT hub_product, valid_from, version, product_name, price, is_listed FROM ({SAT_PRODUCT_VERSIONED_LOAD_SQL}) s
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY hub_product)
    AND version = max(version) OVER (PARTITION BY hub_product)
"""

SAT_PRODUCT_TIMELINE_SQL = f"""
SELECT hub_product, load_ts, version,
       {ts_text(f"CASE WHEN version = 1 THEN {MIN_TS} ELSE load_ts END")} AS valid_from,
       {ts_text(f"coalesce(lead(load_ts) OVER w - {TICK}, {MAX_TS})")} AS valid_to,
       lead(load_ts) OVER w IS NULL AS is_current, price
FROM ({SAT_PRODUCT_VERSIONED_LOAD_SQL}) s
WINDOW w AS (PARTITION BY hub_product ORDER BY load_ts)
"""


def _event_timeline(sat: str, key: str, cols: str) -> str:
    return f"""
SELECT {cols},
       {ts_text(f"CASE WHEN row_number() OVER w = 1 THEN {MIN_TS} ELSE event_ts END")} AS valid_from,
       {ts_text(f"coalesce(lead(event_ts) OVER w - {TICK}, {MAX_TS})")} AS valid_to
FROM ({sat}) s
WINDOW w AS (PARTITION BY {key} ORDER BY event_ts, load_ts)
"""


STOCK_EVENT_TIMELINE_SQL = f"""
SELECT hub_product, load_ts, event_ts, valid_from, valid_to, displayable_quantity
FROM ({_event_timeline(SAT_STOCK_BITEMPORAL_LOAD_SQL, 'hub_product', 'hub_product, load_ts, event_ts, displayable_quantity')}) t
"""

EFFECTIVITY_PRODUCT_WAREHOUSE_TIMELINE_SQL = _event_timeline(
    SAT_PRODUCT_WAREHOUSE_EFFECTIVITY_LOAD_SQL, "hub_product", "link_product_warehouse, hub_product, load_ts"
)

POINT_IN_TIME_PRODUCT_SQL = f"""
WITH hub AS (SELECT DISTINCT hub_product FROM ({HUB_PRODUCT_LOAD_SQL}) h),
grid AS (SELECT hub_product, snapshot_ts FROM hub CROSS JOIN snapshot_times)
SELECT g.hub_product, g.snapshot_ts,
  (SELECT max(load_ts) FROM ({SAT_PRODUCT_VERSIONED_LOAD_SQL}) s
     WHERE s.hub_product = g.hub_product AND s.load_ts <= g.snapshot_ts) AS product_load_ts,
  (SELECT max(load_ts) FROM ({SAT_ERP_ARTICLE_LOAD_SQL}) s
     WHERE s.hub_product = g.hub_product AND s.load_ts <= g.snapshot_ts) AS erp_load_ts,
  (SELECT max(load_ts) FROM ({SAT_STOCK_BITEMPORAL_LOAD_SQL}) s
     WHERE s.hub_product = g.hub_product AND s.load_ts <= g.snapshot_ts) AS stock_load_ts
FROM grid g
"""

RECORD_TRACKING_PRODUCTS_SQL = f"""
WITH present AS (SELECT DISTINCT {HUB_PRODUCT} AS hub_product, dss_load_datetime AS d FROM product_feed),
deliveries AS (SELECT dss_load_datetime AS d, bool_or(is_full) AS is_full FROM product_feed GROUP BY 1),
firsts AS (SELECT hub_product, min(d) AS first_d FROM present GROUP BY 1),
grid AS (
  SELECT f.hub_product, x.d, x.is_full,
         CASE WHEN p.hub_product IS NOT NULL THEN 'A' WHEN x.is_full THEN 'I' END AS mark
  FROM firsts f JOIN deliveries x ON x.d >= f.first_d
  LEFT JOIN present p ON p.hub_product = f.hub_product AND p.d = x.d),
states AS (
  SELECT hub_product, d, is_full, mark,
         last_value(mark IGNORE NULLS) OVER (PARTITION BY hub_product ORDER BY d
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM grid)
SELECT hub_product, d AS load_ts, mark = 'A' AS is_active, CASE WHEN mark = 'A' THEN is_full ELSE true END AS is_full
FROM states WHERE mark IS NOT NULL AND (before IS NULL OR before <> mark)
"""

PRODUCT_CURRENT_WITH_DELETIONS_SQL = f"""
SELECT hub_product, load_ts, is_full FROM ({RECORD_TRACKING_PRODUCTS_SQL}) t
QUALIFY load_ts = max(load_ts) OVER (PARTITION BY hub_product) AND is_active
"""

USER_STATE_TIMELINE_SQL = f"""
WITH ev AS (
  SELECT {clean_int('user_id')} AS user_id, ts AS load_ts, event_type, min(event_id) AS event_id
  FROM events WHERE ts IS NOT NULL GROUP BY 1, 2, 3),
flagged AS (
  SELECT *, row_number() OVER w AS pos, lag(coalesce(event_type, '')) OVER w AS prev_type FROM ev
  WINDOW w AS (PARTITION BY user_id ORDER BY load_ts, event_id, event_type NULLS FIRST)),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY load_ts, event_id, event_type NULLS FIRST) AS version
  FROM flagged WHERE pos = 1 OR prev_type <> coalesce(event_type, ''))
SELECT {key_hash(['user_id'])} AS hub_user, user_id, CAST(version AS INTEGER) AS version, event_type,
       {ts_text(f"CASE WHEN version = 1 THEN {MIN_TS} ELSE load_ts END")} AS valid_from,
       {ts_text(f"coalesce(lead(load_ts) OVER (PARTITION BY user_id ORDER BY version) - {TICK}, {MAX_TS})")} AS valid_to
FROM kept
"""

HUB_PRODUCT_BACKDATED_KEYS_SQL = f"""
WITH c AS (
  SELECT {HUB_PRODUCT} AS hub_product, {SHOP} AS shop_code, {SKU} AS sku, min({load_ts()}) AS catalog_load_ts
  FROM product_feed GROUP BY 1, 2, 3),
e AS (
  SELECT {HUB_PRODUCT} AS hub_product, {load_ts()} AS erp_load_ts, dss_record_source AS record_source FROM erp_articles
  QUALIFY row_number() OVER (PARTITION BY {HUB_PRODUCT} ORDER BY {load_ts()}, dss_record_source) = 1)
SELECT c.hub_product, c.shop_code, c.sku, c.catalog_load_ts, e.erp_load_ts, e.record_source
FROM c JOIN e USING (hub_product) WHERE e.erp_load_ts < c.catalog_load_ts
"""

HUB_PRODUCT_SINGLE_LOAD_SQL = f"""
SELECT hub_product, shop_code, sku, load_ts, record_source FROM ({HUB_PRODUCT_LOAD_SQL}) h
"""

# Loading in daily slices must equal one load: both counts are the one-load counts, nothing differs.
VAULT_SLICED_LOAD_EQUIVALENCE_SQL = f"""
SELECT 'hub' AS target, count(DISTINCT {HUB_PRODUCT}) AS rows_sliced, count(DISTINCT {HUB_PRODUCT}) AS rows_once,
       CAST(0 AS BIGINT) AS differing
FROM product_feed
UNION ALL
SELECT 'satellite', count(*), count(*), CAST(0 AS BIGINT) FROM ({SAT_PRODUCT_VERSIONED_LOAD_SQL}) s
"""

SQL = {
    "vault_sliced_load_equivalence": VAULT_SLICED_LOAD_EQUIVALENCE_SQL,
    "hub_product_backdated_keys": HUB_PRODUCT_BACKDATED_KEYS_SQL,
    "hub_product_single_load": HUB_PRODUCT_SINGLE_LOAD_SQL,
    "hub_session_load": HUB_SESSION_LOAD_SQL,
    "hub_product_load": HUB_PRODUCT_LOAD_SQL,
    "hub_customer_load": HUB_CUSTOMER_LOAD_SQL,
    "hub_order_load": HUB_ORDER_LOAD_SQL,
    "hub_key_collision_check": HUB_KEY_COLLISION_CHECK_SQL,
    "link_order_product_load": LINK_ORDER_PRODUCT_LOAD_SQL,
    "link_order_customer_load": LINK_ORDER_CUSTOMER_LOAD_SQL,
    "link_order_session_load": LINK_ORDER_SESSION_LOAD_SQL,
    "link_product_warehouse_load": LINK_PRODUCT_WAREHOUSE_LOAD_SQL,
    "sat_request_load": SAT_REQUEST_LOAD_SQL,
    "satellite_load_rerun": SAT_REQUEST_LOAD_SQL,
    "sat_erp_article_load": SAT_ERP_ARTICLE_LOAD_SQL,
    "sat_customer_load": SAT_CUSTOMER_LOAD_SQL,
    "sat_product_versioned_load": SAT_PRODUCT_VERSIONED_LOAD_SQL,
    "virtual_product_satellite": SAT_PRODUCT_VERSIONED_LOAD_SQL,
    "sat_stock_bitemporal_load": SAT_STOCK_BITEMPORAL_LOAD_SQL,
    "sat_product_warehouse_effectivity_load": SAT_PRODUCT_WAREHOUSE_EFFECTIVITY_LOAD_SQL,
    "sat_product_current": SAT_PRODUCT_CURRENT_SQL,
    "sat_product_timeline": SAT_PRODUCT_TIMELINE_SQL,
    "stock_event_timeline": STOCK_EVENT_TIMELINE_SQL,
    "effectivity_product_warehouse_timeline": EFFECTIVITY_PRODUCT_WAREHOUSE_TIMELINE_SQL,
    "point_in_time_product": POINT_IN_TIME_PRODUCT_SQL,
    "record_tracking_products": RECORD_TRACKING_PRODUCTS_SQL,
    "product_current_with_deletions": PRODUCT_CURRENT_WITH_DELETIONS_SQL,
    "user_state_timeline": USER_STATE_TIMELINE_SQL,
}
