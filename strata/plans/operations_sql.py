"""Reference SQL for running the order warehouse (see :mod:`strata.plans.operations`)."""

from strata.plans.duck import clean_int, clean_text, key_hash, load_ts
from strata.plans.history_sql import ORDER_HISTORY_LOAD_1_SQL, ORDER_HISTORY_SQL, ORDER_PAYLOAD, order_history
from strata.plans.staging_sql import STAGE_ORDER_HEADERS_SQL
from strata.plans.star_sql import CUSTOMER_DIM_SQL, FACT_SQL, PRODUCT_DIM_SQL, line_stage, product_stage
from strata.plans.vault_sql import HUB_ORDER_LOAD_SQL, LINK_ORDER_CUSTOMER_LOAD_SQL, LINK_ORDER_PRODUCT_LOAD_SQL, RUN_1, RUN_2

EARLY = "dss_load_datetime < TIMESTAMP '2026-04-01'"


def over(sql: str, where: str) -> str:
    """The same statement over the order rows that meet a condition."""
    for table in ("order_headers", "order_lines"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE {where}) {table}")
    return sql


def _hub_runs(name: str, sql: str, key: str) -> str:
    """What two runs do to a hub or link: keys first seen in run 2 although known before are back-dated."""
    return f"""
SELECT 1 AS run_no, '{name}' AS table_name, count(*) AS inserted, 0 AS updated, count(*) AS total_rows FROM ({over(sql, EARLY)}) a
UNION ALL
SELECT 2, '{name}', count(*) FILTER (WHERE a.{key} IS NULL), count(*) FILTER (WHERE b.load_ts < a.load_ts), count(*)
FROM ({sql}) b LEFT JOIN ({over(sql, EARLY)}) a ON a.{key} = b.{key}
"""


def _stamped_runs(name: str, sql: str) -> str:
    """What two runs do to a table with stamps of the runs that inserted and last changed a row."""
    return f"""
SELECT 1 AS run_no, '{name}' AS table_name, count(*) FILTER (WHERE created_at = {RUN_1}) AS inserted, 0 AS updated,
       count(*) FILTER (WHERE created_at = {RUN_1}) AS total_rows FROM ({sql}) t
UNION ALL
SELECT 2, '{name}', count(*) FILTER (WHERE created_at = {RUN_2}),
       count(*) FILTER (WHERE created_at = {RUN_1} AND updated_at = {RUN_2}), count(*) FROM ({sql}) t
"""


ORDER_WAREHOUSE_NIGHTLY_RUNS_SQL = "SELECT CAST(run_no AS INTEGER) AS run_no, table_name, inserted, updated, total_rows FROM (" + " UNION ALL ".join([
    _hub_runs("hub_order", HUB_ORDER_LOAD_SQL, "hub_order"),
    _hub_runs("link_order_product", LINK_ORDER_PRODUCT_LOAD_SQL, "link_order_product"),
    _hub_runs("link_order_customer", LINK_ORDER_CUSTOMER_LOAD_SQL, "link_order_customer"),
    f"""
SELECT 1, 'history_order', count(*), 0, count(*) FROM ({ORDER_HISTORY_LOAD_1_SQL}) a
UNION ALL
SELECT 2, 'history_order', count(*) FILTER (WHERE a.order_id IS NULL), count(*) FILTER (WHERE a.is_current AND NOT b.is_current), count(*)
FROM ({ORDER_HISTORY_SQL}) b LEFT JOIN ({ORDER_HISTORY_LOAD_1_SQL}) a ON a.order_id = b.order_id AND a.version = b.version
""",
    _stamped_runs("dim_product", PRODUCT_DIM_SQL),
    _stamped_runs("dim_customer", CUSTOMER_DIM_SQL),
    _stamped_runs("fact_order_lines", FACT_SQL),
]) + ") r"

VIRTUAL_ORDER_WAREHOUSE_SQL = f"""
SELECT 'stage' AS view_name, hub_order AS row_key, load_ts, change_hash FROM ({STAGE_ORDER_HEADERS_SQL}) s
UNION ALL SELECT 'hub', hub_order, load_ts, NULL FROM ({HUB_ORDER_LOAD_SQL}) h
UNION ALL SELECT 'link', link_order_product, load_ts, NULL FROM ({LINK_ORDER_PRODUCT_LOAD_SQL}) l
UNION ALL SELECT 'dimension', {key_hash(['shop_code', 'sku'])}, load_ts, change_hash FROM ({product_stage('true')}) d
UNION ALL SELECT 'fact', {key_hash(['order_id', 'line_no'])}, load_ts, change_hash FROM ({line_stage('true')}) f
"""


def _changes(name: str, key: str, ids: list[str], before: str, after: str, columns: str) -> str:
    same = " AND ".join(f"a.{k} = b.{k}" for k in ids)
    return f"""
SELECT '{name}' AS table_name, {key} AS row_key, CASE WHEN a.{ids[0]} IS NULL THEN 'delete' ELSE 'update' END AS action, a.load_ts
FROM ({before}) b LEFT JOIN ({after}) a ON {same}
WHERE a.{ids[0]} IS NULL OR ({', '.join(f'a.{c}' for c in columns.split(', '))}) IS DISTINCT FROM ({', '.join(f'b.{c}' for c in columns.split(', '))})
"""


_SOUND = "CAST(dss_load_datetime AS DATE) <> DATE '2026-04-10'"

RETRACT_ORDER_DAY_SQL = " UNION ALL ".join([
    _changes("hub_order", "CAST(b.order_id AS VARCHAR)", ["order_id"], HUB_ORDER_LOAD_SQL, over(HUB_ORDER_LOAD_SQL, _SOUND), "load_ts, record_source"),
    _changes("history_order", "b.order_id || '||' || b.version", ["order_id", "version"], ORDER_HISTORY_SQL, order_history(_SOUND),
             f"valid_from, valid_to, is_current, load_ts, {ORDER_PAYLOAD}"),
    _changes("fact_order_lines", "b.order_id || '||' || b.line_no", ["order_id", "line_no"], line_stage("true"), line_stage(_SOUND),
             "sku, quantity, unit_price, discount_amount, net_amount"),
])

SAT_ORDER_BASKET_LOAD_SQL = f"""
WITH line AS (
  SELECT {key_hash([clean_int('order_id')])} AS hub_order, line_no, dss_load_datetime AS delivery, {load_ts()} AS load_ts,
         {clean_text('sku')} AS sku, quantity, unit_price, discount_amount FROM order_lines),
delivered AS (SELECT DISTINCT hub_order, delivery FROM line),
basket AS (
  SELECT d.hub_order, d.delivery, l.line_no, l.sku, l.quantity, l.unit_price, l.discount_amount
  FROM delivered d JOIN line l ON l.hub_order = d.hub_order AND l.delivery <= d.delivery
  QUALIFY row_number() OVER (PARTITION BY d.hub_order, d.delivery, l.line_no ORDER BY l.load_ts DESC) = 1),
whole AS (
  SELECT hub_order, delivery, array_agg((line_no, sku, quantity, unit_price, discount_amount) ORDER BY line_no) AS lines
  FROM basket GROUP BY 1, 2),
kept AS (
  SELECT hub_order, delivery, row_number() OVER (PARTITION BY hub_order ORDER BY delivery) AS set_no
  FROM (SELECT *, lag(lines) OVER (PARTITION BY hub_order ORDER BY delivery) AS before FROM whole) w
  WHERE before IS NULL OR before IS DISTINCT FROM lines)
SELECT hub_order, CAST(set_no AS INTEGER) AS set_no, line_no, delivery AS load_ts, sku, quantity, unit_price, discount_amount
FROM kept JOIN basket USING (hub_order, delivery)
"""

_SEEN = f"""
SELECT {key_hash([clean_text('w.shop_code'), clean_int('w.sid')])} AS hub_session, a.stored_at,
       {load_ts('w.dss_load_datetime', 'w.dss_sequence_no')} AS load_ts, w.dss_record_source AS record_source
FROM web_requests w JOIN request_arrivals a USING (dss_load_datetime, dss_sequence_no)
"""

STREAM_SESSION_FIRST_SEEN_SQL = f"""
WITH delivery AS (
  SELECT hub_session, stored_at, min(load_ts) AS load_ts, arg_min(record_source, (load_ts, record_source)) AS record_source
  FROM ({_SEEN}) s GROUP BY 1, 2),
earlier AS (
  SELECT *, min(load_ts) OVER (PARTITION BY hub_session ORDER BY stored_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM delivery)
SELECT hub_session, min(load_ts) AS load_ts, arg_min(record_source, (load_ts, stored_at)) AS record_source,
       arg_min(load_ts, stored_at) AS inserted_load_ts, count(*) FILTER (WHERE load_ts < known) AS backdated
FROM earlier GROUP BY 1
"""

SQL = {
    "order_warehouse_nightly_runs": ORDER_WAREHOUSE_NIGHTLY_RUNS_SQL,
    "virtual_order_warehouse": VIRTUAL_ORDER_WAREHOUSE_SQL,
    "retract_order_day": RETRACT_ORDER_DAY_SQL,
    "sat_order_basket_load": SAT_ORDER_BASKET_LOAD_SQL,
}
