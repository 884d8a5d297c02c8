"""Table definitions of the shop warehouse: keys, payloads and run times.

Every landing table is turned into *keyed rows*: the sequenced load time,
cleaned business keys, hash keys and change hash, following one
:class:`~strata.operators.stage.StageSpec` per table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import ts_lit
from strata.operators.stage import StageSpec, extract, prepare
from strata.sources.landing import read_landing

# Load runs of the warehouse's two-run jobs: run 1 takes deliveries before the
# split, run 2 takes the rest.
SPLIT = _dt.datetime(2026, 4, 1)
RUN_1 = _dt.datetime(2026, 4, 1, 6)
RUN_2 = _dt.datetime(2026, 5, 1, 6)
# First version of customer history starts here instead of at the lowest time.
CUSTOMER_FIRST_FROM = _dt.datetime(2026, 3, 1)

REQUEST_PAYLOAD = ("times", "referrer", "url", "search_engine")
PRODUCT_PAYLOAD = ("product_name", "brand", "category_path", "price", "is_listed")
ERP_PAYLOAD = ("article_name", "supplier_code", "purchase_price", "weight_grams", "is_blocked")
STOCK_PAYLOAD = ("displayable_quantity", "warehouse_code")
ORDER_PAYLOAD = ("customer_no", "order_status", "payment_method", "total_price")
CUSTOMER_PAYLOAD = ("email", "postal_code", "city", "segment")
LINE_PAYLOAD = ("discount_amount", "quantity", "sku", "unit_price")

WEB_REQUESTS = StageSpec(
    mapping={
        "shop_code": "shop_code", "session_id": "sid", "request_id": "request_id", "times": "times",
        "referrer": "referrer", "url": "url", "search_engine": "search_engine",
    },
    business_key=("shop_code", "session_id", "request_id"),
    hash_keys={"hub_request": ("shop_code", "session_id", "request_id"), "hub_session": ("shop_code", "session_id")},
    change_hash=REQUEST_PAYLOAD,
)
PRODUCT_FEED = StageSpec(
    mapping=None,
    business_key=("shop_code", "sku"),
    hash_keys={"hub_product": ("shop_code", "sku")},
    change_hash=PRODUCT_PAYLOAD,
)
ERP_ARTICLES = StageSpec(
    mapping=None,
    business_key=("shop_code", "sku"),
    hash_keys={"hub_product": ("shop_code", "sku")},
    change_hash=ERP_PAYLOAD,
)
STOCK_LEVELS = StageSpec(
    mapping=None,
    hash_keys={"hub_product": ("shop_code", "sku")},
    change_hash=STOCK_PAYLOAD,
    event_col=spec.SRC_EVENT,
)
ORDER_HEADERS = StageSpec(
    mapping=None,
    business_key=("order_id",),
    hash_keys={"hub_order": ("order_id",)},
    change_hash=ORDER_PAYLOAD,
)
CUSTOMER_ACCOUNTS = StageSpec(
    mapping=None,
    business_key=("customer_no",),
    hash_keys={"hub_customer": ("customer_no",)},
    change_hash=CUSTOMER_PAYLOAD,
)
ORDER_LINES = StageSpec(
    mapping=None,
    business_key=("order_id", "line_no"),
    hash_keys={},
    change_hash=(),
)

SPECS = {
    "web_requests": WEB_REQUESTS,
    "product_feed": PRODUCT_FEED,
    "erp_articles": ERP_ARTICLES,
    "stock_levels": STOCK_LEVELS,
    "order_headers": ORDER_HEADERS,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "order_lines": ORDER_LINES,
}


def landing(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return read_landing(spark, base_dir, table)


def keyed(df: DataFrame, s: StageSpec) -> DataFrame:
    """Every row (repeats kept) with load time, cleaned keys and hashes."""
    return prepare(extract(df, s), s)


def keyed_rows(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return keyed(landing(spark, base_dir, table), SPECS[table])


def before(df: DataFrame, when: _dt.datetime, col: str = spec.LOAD_TS) -> DataFrame:
    return df.where(F.col(col) < ts_lit(when))


def from_(df: DataFrame, when: _dt.datetime, col: str = spec.LOAD_TS) -> DataFrame:
    return df.where(F.col(col) >= ts_lit(when))


def stored(df: DataFrame) -> DataFrame:
    """A loader's next state without its action column: what is written."""
    return df.drop(spec.ACTION) if spec.ACTION in df.columns else df
