"""Stage jobs of the shop warehouse: prepared rows of one run, per landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import spec
from strata.functions.keys import hex_keys
from strata.operators.audit import quarantine
from strata.operators.stage import StageSpec, load_merged_stage, load_stage
from strata.plans import loads, shop
from strata.plans.shop import RUN_2, keyed_rows, landing
from strata.sources.io import publish_view
from strata.sources.workspace import Workspace

# The web request stage's stored newest load time when the stage job runs.
WEB_REQUEST_MARK = shop.SPLIT


def request_hash_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every web request row with cleaned keys, key hashes, change hash and load time."""
    rows = keyed_rows(spark, base, "web_requests")
    rows = rows.withColumn("key_hex", F.col("hub_request"))
    rows = hex_keys(rows, ["key_hex"])
    return rows.select("shop_code", "session_id", "request_id", spec.LOAD_TS, "hub_session", "hub_request", "key_hex",
                       spec.CHANGE_HASH)


def web_request_stage(spark: SparkSession, base: str, mark=WEB_REQUEST_MARK) -> DataFrame:
    return load_stage(landing(spark, base, "web_requests"), shop.WEB_REQUESTS, RUN_2, mark)


STAGE_WEB_REQUEST_COLUMNS = ["hub_request", "hub_session", "shop_code", "session_id", "request_id", "times", "referrer",
                             "url", "search_engine", spec.LOAD_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH,
                             spec.CREATED_AT, spec.UPDATED_AT]


def stage_web_requests(spark: SparkSession, base: str) -> DataFrame:
    """Web request stage of one run: rows after the stage mark, newest per request key."""
    ws = Workspace(spark, "stage_web_requests")
    stage = web_request_stage(spark, base).select(*STAGE_WEB_REQUEST_COLUMNS)
    return ws.write(stage, "stage_web_requests")


def stage_products_merged(spark: SparkSession, base: str) -> DataFrame:
    """Catalog and ERP staged under one mapping and appended, each de-duplicated on its own."""
    common = dict(
        business_key=("shop_code", "sku"),
        hash_keys={"hub_product": ("shop_code", "sku")},
        change_hash=("price", "product_name"),
    )
    catalog = StageSpec(mapping={"shop_code": "shop_code", "sku": "sku", "product_name": "product_name",
                                 "price": F.col("price").cast("decimal(18,4)")}, **common)
    erp = StageSpec(mapping={"shop_code": "shop_code", "sku": "sku", "product_name": "article_name",
                             "price": F.col("purchase_price").cast("decimal(18,4)")}, **common)
    merged = load_merged_stage(
        [(landing(spark, base, "product_feed"), catalog), (landing(spark, base, "erp_articles"), erp)], RUN_2
    )
    cols = ["hub_product", "shop_code", "sku", "product_name", "price", spec.LOAD_TS, spec.RECORD_SOURCE,
            spec.CHANGE_HASH]
    return Workspace(spark, "stage_products_merged").write(merged.select(*cols), "stage_products")


def stage_customer_accounts(spark: SparkSession, base: str) -> DataFrame:
    """CRM stage: cleaned customer number, hashes, newest row per customer."""
    stage = load_stage(landing(spark, base, "customer_accounts"), shop.CUSTOMER_ACCOUNTS, RUN_2)
    cols = ["hub_customer", "customer_no", "shop_code", "email", "postal_code", "city", "segment", spec.LOAD_TS,
            spec.RECORD_SOURCE, spec.CHANGE_HASH]
    return Workspace(spark, "stage_customer_accounts").write(stage.select(*cols), "stage_customer_accounts")


def stage_stock_levels(spark: SparkSession, base: str) -> DataFrame:
    """Stock stage for satellites: every distinct reading with load and event time."""
    rows = loads.stock_rows(spark, base)
    return rows.select("hub_product", "shop_code", "sku", "warehouse_code", "displayable_quantity", spec.EVENT_TS,
                       spec.LOAD_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH)


def stage_order_headers(spark: SparkSession, base: str) -> DataFrame:
    """Order header stage: one row per (order, load time); only exact repeats collapse."""
    rows = keyed_rows(spark, base, "order_headers")
    rows = rows.dropDuplicates(["order_id", spec.LOAD_TS])
    return rows.select("hub_order", "order_id", "shop_code", "customer_no", "order_status", "payment_method",
                       "total_price", "order_datetime", spec.LOAD_TS, spec.CHANGE_HASH)


def product_change_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Change hash of every catalog row."""
    return keyed_rows(spark, base, "product_feed").select("hub_product", spec.LOAD_TS, spec.CHANGE_HASH)


ORDER_LINE_LANDING = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("shop_code", T.StringType(), False),
    T.StructField("sku", T.StringType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("unit_price", T.DecimalType(18, 2), False),
    T.StructField("discount_amount", T.DecimalType(18, 2), True),
    T.StructField("dss_load_datetime", T.TimestampNTZType(), False),
    T.StructField("dss_sequence_no", T.IntegerType(), False),
    T.StructField("dss_record_source", T.StringType(), False),
])


def landing_conform_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Conform order lines to the declared landing schema; split off rows breaking its rules."""
    ws = Workspace(spark, "landing_conform_quarantine")
    not_null = [f.name for f in ORDER_LINE_LANDING.fields if not f.nullable]
    rules = [("blank sku", F.trim(F.col("sku")) == ""), ("negative quantity", F.col("quantity") < 0)]
    checked = ws.write(quarantine(landing(spark, base, "order_lines"), ORDER_LINE_LANDING, not_null, rules), "checked")
    ws.write(checked.where(~F.col("is_valid")).drop("is_valid"), "order_lines_quarantine")
    ws.write(checked.where(F.col("is_valid")).drop("is_valid", "reason"), "order_lines_conformed")
    return checked


def published_request_view(spark: SparkSession, base: str) -> DataFrame:
    """External search traffic as a distinct reporting view."""
    mapping = {
        "shop": F.upper(F.trim("shop_code")),
        "engine": F.lower(F.trim("search_engine")),
        "day": F.to_date(spec.SRC_LOAD),
        "sid": F.col("sid"),
    }
    return publish_view(landing(spark, base, "web_requests"), "published_request_view", mapping,
                        where=F.col("search_engine").isNotNull(), distinct=True)
