"""Reference SQL for the stage jobs (see :mod:`strata.plans.staging`)."""

from strata.plans.duck import change_hash, clean_int, clean_text, key_hash, load_ts

REQUEST_CHANGE = {"referrer": "text", "search_engine": "text", "times": "num", "url": "text"}

# Keyed web request rows, the base of several statements below.
_REQUESTS = f"""
SELECT {clean_text('shop_code')} AS shop_code, {clean_int('sid')} AS session_id,
       {clean_int('request_id')} AS request_id, times, referrer, url, search_engine,
       {load_ts()} AS load_ts, dss_load_datetime, dss_record_source AS record_source,
       {change_hash(REQUEST_CHANGE)} AS change_hash
FROM web_requests
"""

REQUEST_HASH_KEYS_SQL = f"""
SELECT shop_code, session_id, request_id, load_ts,
       {key_hash(['shop_code', 'session_id'])} AS hub_session,
       {key_hash(['shop_code', 'session_id', 'request_id'])} AS hub_request,
       upper({key_hash(['shop_code', 'session_id', 'request_id'])}) AS key_hex,
       change_hash
FROM ({_REQUESTS}) r
"""

STAGE_WEB_REQUESTS_SQL = f"""
SELECT {key_hash(['shop_code', 'session_id', 'request_id'])} AS hub_request,
       {key_hash(['shop_code', 'session_id'])} AS hub_session,
       shop_code, session_id, request_id, times, referrer, url, search_engine, load_ts, record_source, change_hash,
       TIMESTAMP '2026-05-01 06:00:00' AS created_at, TIMESTAMP '2026-05-01 06:00:00' AS updated_at
FROM ({_REQUESTS}) r
WHERE load_ts > TIMESTAMP '2026-04-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY shop_code, session_id, request_id ORDER BY load_ts DESC) = 1
"""

STAGE_CUSTOMER_ACCOUNTS_SQL = f"""
SELECT {key_hash([clean_text('customer_no')])} AS hub_customer, {clean_text('customer_no')} AS customer_no,
       shop_code, email, postal_code, city, segment, {load_ts()} AS load_ts, dss_record_source AS record_source,
       {change_hash({'city': 'text', 'email': 'text', 'postal_code': 'text', 'segment': 'text'})} AS change_hash
FROM customer_accounts
QUALIFY row_number() OVER (PARTITION BY {clean_text('customer_no')} ORDER BY {load_ts()} DESC) = 1
"""

STAGE_STOCK_LEVELS_SQL = f"""
SELECT DISTINCT {key_hash([clean_text('shop_code'), clean_text('sku')])} AS hub_product,
       {clean_text('shop_code')} AS shop_code, {clean_text('sku')} AS sku, warehouse_code, displayable_quantity,
       dss_event_datetime AS event_ts, {load_ts()} AS load_ts, dss_record_source AS record_source,
       {change_hash({'displayable_quantity': 'num', 'warehouse_code': 'text'})} AS change_hash
FROM stock_levels
"""

STAGE_ORDER_HEADERS_SQL = f"""
SELECT DISTINCT {key_hash([clean_int('order_id')])} AS hub_order, {clean_int('order_id')} AS order_id, shop_code,
       customer_no, order_status, payment_method, total_price, order_datetime, {load_ts()} AS load_ts,
       {change_hash({'customer_no': 'text', 'order_status': 'text', 'payment_method': 'text', 'total_price': 'num'})}
         AS change_hash
FROM order_headers
"""

_MERGED_PART = """
SELECT {h} AS hub_product, {shop} AS shop_code, {sku} AS sku, {name} AS product_name,
       CAST({price} AS DECIMAL(18,4)) AS price, {lts} AS load_ts, dss_record_source AS record_source,
       {ch} AS change_hash
FROM {table}
QUALIFY row_number() OVER (PARTITION BY {shop}, {sku} ORDER BY {lts} DESC) = 1
"""


def _merged(table: str, name: str, price: str) -> str:
    shop, sku = clean_text("shop_code"), clean_text("sku")
    price_text = f"CAST(CAST({price} AS DECIMAL(18,4)) AS VARCHAR)"
    ch = change_hash({"price": "num", "product_name": "text"}).replace("CAST(price AS VARCHAR)", price_text)
    ch = ch.replace("product_name", name) if name != "product_name" else ch
    return _MERGED_PART.format(h=key_hash([shop, sku]), shop=shop, sku=sku, name=name, price=price, lts=load_ts(),
                               ch=ch, table=table)


STAGE_PRODUCTS_MERGED_SQL = (
    _merged("product_feed", "product_name", "price") + " UNION ALL " + _merged("erp_articles", "article_name",
                                                                                "purchase_price")
)

PRODUCT_CHANGE = {"brand": "text", "category_path": "text", "is_listed": "bool", "price": "num",
                  "product_name": "text"}

PRODUCT_CHANGE_HASHES_SQL = f"""
SELECT {key_hash([clean_text('shop_code'), clean_text('sku')])} AS hub_product, {load_ts()} AS load_ts,
       {change_hash(PRODUCT_CHANGE)} AS change_hash
FROM product_feed
"""

LANDING_CONFORM_QUARANTINE_SQL = """
SELECT order_id, line_no, shop_code, sku, quantity, unit_price, discount_amount, dss_load_datetime,
       dss_sequence_no, dss_record_source, reason IS NULL AS is_valid, reason
FROM (
  SELECT *, CASE
      WHEN order_id IS NULL THEN 'order_id' WHEN line_no IS NULL THEN 'line_no'
      WHEN shop_code IS NULL THEN 'shop_code' WHEN sku IS NULL THEN 'sku'
      WHEN quantity IS NULL THEN 'quantity' WHEN unit_price IS NULL THEN 'unit_price'
      WHEN dss_load_datetime IS NULL THEN 'dss_load_datetime' WHEN dss_sequence_no IS NULL THEN 'dss_sequence_no'
      WHEN dss_record_source IS NULL THEN 'dss_record_source'
      WHEN trim(sku) = '' THEN 'blank sku' WHEN quantity < 0 THEN 'negative quantity' END AS reason
  FROM order_lines) t
"""

PUBLISHED_REQUEST_VIEW_SQL = """
SELECT DISTINCT upper(trim(shop_code)) AS shop, lower(trim(search_engine)) AS engine,
       CAST(dss_load_datetime AS DATE) AS day, sid
FROM web_requests WHERE search_engine IS NOT NULL
"""

SQL = {
    "request_hash_keys": REQUEST_HASH_KEYS_SQL,
    "stage_web_requests": STAGE_WEB_REQUESTS_SQL,
    "stage_customer_accounts": STAGE_CUSTOMER_ACCOUNTS_SQL,
    "stage_stock_levels": STAGE_STOCK_LEVELS_SQL,
    "stage_order_headers": STAGE_ORDER_HEADERS_SQL,
    "stage_products_merged": STAGE_PRODUCTS_MERGED_SQL,
    "product_change_hashes": PRODUCT_CHANGE_HASHES_SQL,
    "landing_conform_quarantine": LANDING_CONFORM_QUARANTINE_SQL,
    "published_request_view": PUBLISHED_REQUEST_VIEW_SQL,
}
