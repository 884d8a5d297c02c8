"""Reference SQL for the star-schema jobs (see :mod:`strata.plans.star`).

Two-run loads are restated from the two runs' stages: run 1 takes deliveries
before the split, run 2 the rest.
"""

from strata.plans.duck import MIN_TS, ZERO_HASH, change_hash, clean_int, clean_text, load_ts, ts_text
from strata.plans.staging_sql import PRODUCT_CHANGE

SPLIT = "TIMESTAMP '2026-04-01 00:00:00'"
RUN_1 = "TIMESTAMP '2026-04-01 06:00:00'"
RUN_2 = "TIMESTAMP '2026-05-01 06:00:00'"
SHOP, SKU = clean_text("shop_code"), clean_text("sku")


def product_stage(where: str) -> str:
    return f"""
SELECT {SHOP} AS shop_code, {SKU} AS sku, product_name, brand, category_path, price, is_listed,
       {load_ts()} AS load_ts, {change_hash(PRODUCT_CHANGE)} AS change_hash
FROM product_feed WHERE {where}
QUALIFY row_number() OVER (PARTITION BY {SHOP}, {SKU} ORDER BY {load_ts()} DESC) = 1
"""


_P_ATTRS = "product_name, brand, category_path, price, is_listed, load_ts, change_hash"


def _product_dim(run1_extra: str = "") -> str:
    """Product dimension after two runs; `run1_extra` adds placeholder rows after run 1."""
    return f"""
WITH s1 AS ({product_stage(f'dss_load_datetime < {SPLIT}')}),
     s2 AS ({product_stage(f'dss_load_datetime >= {SPLIT}')}),
     d1 AS (
       SELECT row_number() OVER (ORDER BY shop_code, sku) AS product_key, shop_code, sku, {_P_ATTRS},
              {RUN_1} AS created_at, {RUN_1} AS updated_at FROM s1
       {run1_extra}),
     n2 AS (
       SELECT (SELECT coalesce(max(product_key), 0) FROM d1) + row_number() OVER (ORDER BY shop_code, sku)
                AS product_key, shop_code, sku, {_P_ATTRS}, {RUN_2} AS created_at, {RUN_2} AS updated_at
       FROM s2 WHERE NOT EXISTS (SELECT 1 FROM d1 WHERE d1.shop_code = s2.shop_code AND d1.sku = s2.sku)),
     kept AS (
       SELECT d1.product_key, d1.shop_code, d1.sku,
              CASE WHEN ch THEN s2.product_name ELSE d1.product_name END AS product_name,
              CASE WHEN ch THEN s2.brand ELSE d1.brand END AS brand,
              CASE WHEN ch THEN s2.category_path ELSE d1.category_path END AS category_path,
              CASE WHEN ch THEN s2.price ELSE d1.price END AS price,
              CASE WHEN ch THEN s2.is_listed ELSE d1.is_listed END AS is_listed,
              CASE WHEN ch THEN s2.load_ts ELSE d1.load_ts END AS load_ts,
              CASE WHEN ch THEN s2.change_hash ELSE d1.change_hash END AS change_hash,
              d1.created_at, CASE WHEN ch THEN {RUN_2} ELSE d1.updated_at END AS updated_at
       FROM (SELECT d1.*, s2.shop_code IS NOT NULL AND s2.change_hash IS DISTINCT FROM d1.change_hash AS ch
             FROM d1 LEFT JOIN s2 USING (shop_code, sku)) d1
       LEFT JOIN s2 USING (shop_code, sku))
SELECT * FROM kept UNION ALL SELECT * FROM n2
UNION ALL SELECT -1, '-1', '-1', NULL, NULL, NULL, NULL, NULL, {MIN_TS}, {ZERO_HASH}, {RUN_1}, {RUN_1}
"""


PRODUCT_DIM_SQL = _product_dim()

DIM_PRODUCT_LOAD_SQL = f"""
SELECT product_key, shop_code, sku, product_name, brand, category_path, price, is_listed,
       {ts_text('load_ts')} AS load_ts, change_hash, created_at, updated_at
FROM ({PRODUCT_DIM_SQL}) d
"""

DIM_PRODUCT_REPORTING_SQL = f"""
SELECT product_key, shop_code, sku, coalesce(product_name, 'unknown') AS product_name,
       coalesce(brand, 'unknown') AS brand, coalesce(category_path, 'unknown') AS category_path,
       coalesce(price, 0) AS price, coalesce(is_listed, false) AS is_listed
FROM ({PRODUCT_DIM_SQL}) d
"""

LOAD_RUN_SUMMARY_SQL = f"""
WITH s1 AS ({product_stage(f'dss_load_datetime < {SPLIT}')}),
     s2 AS ({product_stage(f'dss_load_datetime >= {SPLIT}')}),
     j AS (SELECT s2.change_hash AS h2, s1.change_hash AS h1, s1.sku IS NOT NULL AS stored
           FROM s2 LEFT JOIN s1 USING (shop_code, sku))
SELECT 'insert' AS action, count(*) FILTER (WHERE NOT stored) AS rows FROM j
UNION ALL SELECT 'update', count(*) FILTER (WHERE stored AND h1 <> h2) FROM j
UNION ALL SELECT 'keep', count(*) FILTER (WHERE stored AND h1 = h2) FROM j
UNION ALL SELECT 'delete', 0
"""


def _customer_stage(where: str) -> str:
    return f"""
SELECT {clean_text('customer_no')} AS customer_no, shop_code, email, city, country_code, segment, {load_ts()} AS load_ts
FROM customer_accounts WHERE {where}
QUALIFY row_number() OVER (PARTITION BY {clean_text('customer_no')} ORDER BY {load_ts()} DESC) = 1
"""


_C_ATTRS = ["shop_code", "email", "city", "country_code", "segment", "load_ts"]
CUSTOMER_DIM_SQL = f"""
WITH s1 AS ({_customer_stage(f'dss_load_datetime < {SPLIT}')}),
     s2 AS ({_customer_stage(f'dss_load_datetime >= {SPLIT}')}),
     d1 AS (SELECT row_number() OVER (ORDER BY customer_no) AS customer_key, * FROM s1),
     n2 AS (
       SELECT (SELECT coalesce(max(customer_key), 0) FROM d1) + row_number() OVER (ORDER BY customer_no)
                AS customer_key, customer_no, {', '.join(_C_ATTRS)}, {RUN_2} AS created_at, {RUN_2} AS updated_at
       FROM s2 WHERE customer_no NOT IN (SELECT customer_no FROM d1)),
     kept AS (
       SELECT d1.customer_key, d1.customer_no,
              {', '.join(f'CASE WHEN ch THEN s2.{c} ELSE d1.{c} END AS {c}' for c in _C_ATTRS)},
              {RUN_1} AS created_at, CASE WHEN ch THEN {RUN_2} ELSE {RUN_1} END AS updated_at
       FROM (SELECT d1.*, s2.customer_no IS NOT NULL AND s2.load_ts <> d1.load_ts AS ch
             FROM d1 LEFT JOIN s2 USING (customer_no)) d1
       LEFT JOIN s2 USING (customer_no))
SELECT * FROM kept UNION ALL SELECT * FROM n2
UNION ALL SELECT -1, '-1', NULL, NULL, NULL, NULL, NULL, {MIN_TS}, {RUN_1}, {RUN_1}
"""

DIM_CUSTOMER_LOAD_SQL = f"""
SELECT customer_key, customer_no, shop_code, email, city, country_code, segment, {ts_text('load_ts')} AS load_ts,
       created_at, updated_at
FROM ({CUSTOMER_DIM_SQL}) d
"""

DIM_SHOP_LOAD_SQL = """
SELECT shop_id AS shop_key, shop_code, shop_name, country_code, currency, time_zone FROM shops
UNION ALL SELECT -1, '-1', NULL, NULL, NULL, NULL
"""

LINE_CHANGE = {"discount_amount": "num", "quantity": "num", "sku": "text", "unit_price": "num"}


def line_stage(where: str) -> str:
    return f"""
SELECT {clean_int('order_id')} AS order_id, {clean_int('line_no')} AS line_no, {SHOP} AS shop_code, sku, quantity,
       unit_price, discount_amount, CAST(quantity * unit_price - discount_amount AS DECIMAL(18,2)) AS net_amount,
       {change_hash(LINE_CHANGE)} AS change_hash, {load_ts()} AS load_ts
FROM (SELECT * REPLACE ({SKU} AS sku) FROM order_lines WHERE {where}) l
QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')}, {clean_int('line_no')} ORDER BY {load_ts()} DESC) = 1
"""


def _fact(replace: bool) -> str:
    created = (f"CASE WHEN s1.order_id IS NULL OR (s2.order_id IS NOT NULL AND s1.change_hash <> s2.change_hash) "
               f"THEN {RUN_2} ELSE {RUN_1} END") if replace else \
        f"CASE WHEN s1.order_id IS NULL THEN {RUN_2} ELSE {RUN_1} END"
    pick = "CASE WHEN s2.order_id IS NOT NULL THEN s2.{c} ELSE s1.{c} END AS {c}"
    return f"""
WITH s1 AS ({line_stage(f'dss_load_datetime < {SPLIT}')}),
     s2 AS ({line_stage(f'dss_load_datetime >= {SPLIT}')})
SELECT coalesce(s1.order_id, s2.order_id) AS order_id, coalesce(s1.line_no, s2.line_no) AS line_no,
       {', '.join(pick.format(c=c) for c in ['shop_code', 'sku', 'quantity', 'unit_price', 'discount_amount', 'net_amount'])},
       {created} AS created_at,
       CASE WHEN s2.order_id IS NOT NULL AND (s1.order_id IS NULL OR s1.change_hash <> s2.change_hash)
            THEN {RUN_2} ELSE {RUN_1} END AS updated_at
FROM s1 FULL OUTER JOIN s2 ON s1.order_id = s2.order_id AND s1.line_no = s2.line_no
"""


FACT_SQL = _fact(False)
_FACT_COLS = "order_id, line_no, sku, quantity, unit_price, discount_amount, net_amount, created_at, updated_at"
FACT_ORDER_LINES_UPSERT_SQL = f"SELECT {_FACT_COLS} FROM ({FACT_SQL}) f"
FACT_ORDER_LINES_REPLACE_SQL = f"SELECT {_FACT_COLS} FROM ({_fact(True)}) f"

FACT_DAILY_TRAFFIC_RELOAD_SQL = f"""
SELECT {SHOP} AS shop_code, CAST(dss_load_datetime AS DATE) AS day, count(*) AS requests,
       count(DISTINCT sid) AS sessions, CAST(sum(times) AS BIGINT) AS hits, {RUN_2} AS created_at
FROM web_requests GROUP BY 1, 2
"""

# Order lines as staged for key lookups: newest line, customer of the newest header.
KEYED_LINES_SQL = f"""
WITH l AS (
  SELECT {clean_int('order_id')} AS order_id, {clean_int('line_no')} AS line_no, {SHOP} AS shop_code, {SKU} AS sku,
         quantity, unit_price, discount_amount, {load_ts()} AS load_ts
  FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')}, {clean_int('line_no')} ORDER BY {load_ts()} DESC) = 1),
h AS (
  SELECT {clean_int('order_id')} AS order_id, CASE WHEN customer_no IS NOT NULL THEN {clean_text('customer_no')} END
           AS customer_no, {load_ts()} AS header_ts
  FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY {clean_int('order_id')} ORDER BY {load_ts()} DESC) = 1)
SELECT l.*, h.customer_no, greatest(l.load_ts, coalesce(h.header_ts, l.load_ts)) AS keyed_ts
FROM l LEFT JOIN h USING (order_id)
"""

UNRESOLVED_LOOKUP_REPORT_SQL = f"""
WITH lines AS ({KEYED_LINES_SQL}),
p AS (SELECT shop_code, sku FROM ({PRODUCT_DIM_SQL}) d),
c AS (SELECT customer_no FROM ({CUSTOMER_DIM_SQL}) d),
m AS (
  SELECT lines.*, NOT EXISTS (SELECT 1 FROM p WHERE p.shop_code = lines.shop_code AND p.sku = lines.sku) AS miss_p,
         customer_no IS NOT NULL AND customer_no NOT IN (SELECT customer_no FROM c) AS miss_c
  FROM lines)
SELECT 'product' AS dimension, count(DISTINCT (shop_code, sku)) FILTER (WHERE miss_p) AS missing_keys,
       count(*) FILTER (WHERE miss_p) AS lines, CAST(0 AS BIGINT) AS guest_lines FROM m
UNION ALL
SELECT 'customer', count(DISTINCT customer_no) FILTER (WHERE miss_c), count(*) FILTER (WHERE miss_c),
       count(*) FILTER (WHERE customer_no IS NULL) FROM m
"""

STAGE_ORDER_LINES_KEYED_SQL = f"""
WITH lines AS ({KEYED_LINES_SQL}),
p AS (SELECT product_key, shop_code, sku FROM ({PRODUCT_DIM_SQL}) d),
c AS (SELECT customer_key, customer_no FROM ({CUSTOMER_DIM_SQL}) d),
pm AS (
  SELECT shop_code, sku, (SELECT max(product_key) FROM p) + row_number() OVER (ORDER BY shop_code, sku) AS product_key
  FROM (SELECT DISTINCT shop_code, sku FROM lines) x
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.shop_code = x.shop_code AND p.sku = x.sku)),
cm AS (
  SELECT customer_no, (SELECT max(customer_key) FROM c) + row_number() OVER (ORDER BY customer_no) AS customer_key
  FROM (SELECT DISTINCT customer_no FROM lines WHERE customer_no IS NOT NULL) x
  WHERE customer_no NOT IN (SELECT customer_no FROM c)),
allp AS (SELECT * FROM p UNION ALL SELECT product_key, shop_code, sku FROM pm),
allc AS (SELECT * FROM c UNION ALL SELECT customer_key, customer_no FROM cm)
SELECT lines.order_id, lines.line_no, allp.product_key, coalesce(allc.customer_key, -1) AS customer_key,
       quantity, unit_price, discount_amount, keyed_ts AS load_ts
FROM lines JOIN allp USING (shop_code, sku) LEFT JOIN allc USING (customer_no)
"""

_PLACEHOLDERS = f"""
       UNION ALL
       SELECT (SELECT count(*) FROM s1) + row_number() OVER (ORDER BY shop_code, sku), shop_code, sku,
              NULL, NULL, NULL, NULL, NULL, {MIN_TS}, {ZERO_HASH}, {RUN_1}, {RUN_1}
       FROM (SELECT DISTINCT shop_code, sku FROM ({KEYED_LINES_SQL}) l) x
       WHERE NOT EXISTS (SELECT 1 FROM s1 WHERE s1.shop_code = x.shop_code AND s1.sku = x.sku)
"""

DIMENSION_PLACEHOLDER_FILL_SQL = f"""
SELECT product_key, shop_code, sku, product_name, price, {ts_text('load_ts')} AS load_ts, change_hash
FROM ({_product_dim(_PLACEHOLDERS)}) d
"""

DIM_PRODUCT_CHANGES_RUN2_SQL = f"""
WITH s1 AS ({product_stage(f'dss_load_datetime < {SPLIT}')}),
     s2 AS ({product_stage(f'dss_load_datetime >= {SPLIT}')}),
     d1 AS (SELECT row_number() OVER (ORDER BY shop_code, sku) AS product_key, * FROM s1)
SELECT d1.product_key, s2.shop_code, s2.sku, d1.change_hash AS old_hash, s2.change_hash AS new_hash, s2.load_ts
FROM s2 JOIN d1 USING (shop_code, sku) WHERE s2.change_hash <> d1.change_hash
"""

DIM_CUSTOMER_OVERWRITES_RUN2_SQL = f"""
WITH s1 AS ({_customer_stage(f'dss_load_datetime < {SPLIT}')}),
     s2 AS ({_customer_stage(f'dss_load_datetime >= {SPLIT}')}),
     d1 AS (SELECT row_number() OVER (ORDER BY customer_no) AS customer_key, * FROM s1)
SELECT d1.customer_key, s2.customer_no, d1.load_ts AS stored_load_ts, s2.load_ts AS new_load_ts
FROM s2 JOIN d1 USING (customer_no) WHERE s2.load_ts <> d1.load_ts
"""

SQL = {
    "dim_product_changes_run2": DIM_PRODUCT_CHANGES_RUN2_SQL,
    "dim_customer_overwrites_run2": DIM_CUSTOMER_OVERWRITES_RUN2_SQL,
    "dim_product_load": DIM_PRODUCT_LOAD_SQL,
    "dim_product_reporting": DIM_PRODUCT_REPORTING_SQL,
    "load_run_summary": LOAD_RUN_SUMMARY_SQL,
    "dim_customer_load": DIM_CUSTOMER_LOAD_SQL,
    "dim_shop_load": DIM_SHOP_LOAD_SQL,
    "fact_order_lines_upsert": FACT_ORDER_LINES_UPSERT_SQL,
    "fact_order_lines_replace": FACT_ORDER_LINES_REPLACE_SQL,
    "fact_daily_traffic_reload": FACT_DAILY_TRAFFIC_RELOAD_SQL,
    "unresolved_lookup_report": UNRESOLVED_LOOKUP_REPORT_SQL,
    "stage_order_lines_keyed": STAGE_ORDER_LINES_KEYED_SQL,
    "dimension_placeholder_fill": DIMENSION_PLACEHOLDER_FILL_SQL,
}
