"""Data Vault jobs of the shop warehouse: hubs, links, satellites and their readers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.functions.keys import add_change_hash, clean_keys, hash_of
from strata.functions.times import interval_text
from strata.operators import reading
from strata.operators import snapshots as snapshots_ops
from strata.operators import tracking as tracking_ops
from strata.operators import vault as vault_ops
from strata.operators.sequence import has_hot_groups
from strata.operators.stage import StageSpec
from strata.plans import loads, shop
from strata.plans.shop import RUN_1, RUN_2, SPLIT, before, from_, keyed, keyed_rows, landing, stored
from strata.sources.io import virtual_layer
from strata.sources.workspace import Workspace

# --- hubs ------------------------------------------------------------------------------------


def hub_product_load(spark: SparkSession, base: str) -> DataFrame:
    """Product hub from the catalog (run 1) and the ERP (run 2), back-dating keys the ERP saw earlier."""
    hub = loads.product_hub(spark, base, Workspace(spark, "hub_product_load"))
    return hub.select("hub_product", "shop_code", "sku", spec.LOAD_TS, spec.RECORD_SOURCE, spec.CREATED_AT,
                      spec.UPDATED_AT)


def hub_session_load(spark: SparkSession, base: str) -> DataFrame:
    """Session hub: one row per cleaned (shop_code, sid), loaded in two slices; new keys appended."""
    ws = Workspace(spark, "hub_session_load")
    rows = keyed_rows(spark, base, "web_requests")
    keys = ["shop_code", "session_id"]
    hub = ws.write(stored(vault_ops.load_hub(before(rows, SPLIT), None, "hub_session", keys, RUN_1)), "hub_session")
    new = vault_ops.load_hub(from_(rows, SPLIT), hub, "hub_session", keys, RUN_2, backdate=False)
    hub = ws.append(stored(new.where(F.col(spec.ACTION) == spec.INSERT)), "hub_session")
    return hub.select("hub_session", "shop_code", "session_id", spec.LOAD_TS, spec.RECORD_SOURCE)


def _two_source_hub(spark, base, name, first, second, key, business_keys):
    ws = Workspace(spark, name)
    hub = ws.write(stored(vault_ops.load_hub(first, None, key, business_keys, RUN_1)), "hub_1")
    return ws.write(stored(vault_ops.load_hub(second, hub, key, business_keys, RUN_2)), "hub_2")


def hub_customer_load(spark: SparkSession, base: str) -> DataFrame:
    """Customer hub from the CRM (run 1) and from order headers (run 2); guests are key '-1'."""
    crm = keyed_rows(spark, base, "customer_accounts")
    orders = keyed(landing(spark, base, "order_headers"), StageSpec(hash_keys={"hub_customer": ("customer_no",)}))
    hub = _two_source_hub(spark, base, "hub_customer_load", crm, orders, "hub_customer", ["customer_no"])
    return hub.select("hub_customer", "customer_no", spec.LOAD_TS, spec.RECORD_SOURCE)


def hub_order_load(spark: SparkSession, base: str) -> DataFrame:
    """Order hub from order headers (run 1) and order lines (run 2); early lines back-date."""
    headers = keyed_rows(spark, base, "order_headers")
    lines = keyed(landing(spark, base, "order_lines"), StageSpec(hash_keys={"hub_order": ("order_id",)}))
    hub = _two_source_hub(spark, base, "hub_order_load", headers, lines, "hub_order", ["order_id"])
    return hub.select("hub_order", "order_id", spec.LOAD_TS, spec.RECORD_SOURCE)


def hub_key_collision_check(spark: SparkSession, base: str) -> DataFrame:
    """Hash keys shared by different business keys, or stored more than once, in the product hub."""
    hub = loads.product_hub(spark, base, Workspace(spark, "hub_key_collision_check"))
    return (
        hub.groupBy("hub_product")
        .agg(F.count_distinct(F.struct("shop_code", "sku")).alias("distinct_keys"), F.count(F.lit(1)).alias("rows"))
        .where((F.col("distinct_keys") > 1) | (F.col("rows") > 1))
    )


# --- links ------------------------------------------------------------------------------------


def _link(stage: DataFrame, key: str, refs: list[str]) -> DataFrame:
    return vault_ops.load_link(stage, None, key, refs, RUN_1).select(key, *refs, spec.LOAD_TS, spec.RECORD_SOURCE)


def link_order_product_load(spark: SparkSession, base: str) -> DataFrame:
    """Order-product link identified by hub hashes, from order lines."""
    s = StageSpec(hash_keys={
        "hub_order": ("order_id",),
        "hub_product": ("shop_code", "sku"),
        "link_order_product": ("order_id", "shop_code", "sku"),
    })
    return _link(keyed(landing(spark, base, "order_lines"), s), "link_order_product", ["hub_order", "hub_product"])


def link_order_customer_load(spark: SparkSession, base: str) -> DataFrame:
    """Order-customer link identified by business keys, from order headers."""
    s = StageSpec(hash_keys={"link_order_customer": ("order_id", "customer_no")})
    return _link(keyed(landing(spark, base, "order_headers"), s), "link_order_customer", ["order_id", "customer_no"])


ORDER_SESSION = StageSpec(hash_keys={
    "hub_order": ("order_id",),
    "hub_session": ("shop_code", "sid"),
    "link_order_session": ("order_id", "shop_code", "sid"),
})


def order_session_rows(spark: SparkSession, base: str) -> DataFrame:
    """Order header rows keyed by order, session and their link; `has_session` tells a null sid."""
    headers = landing(spark, base, "order_headers").withColumn("has_session", F.col("sid").isNotNull())
    return keyed(headers, ORDER_SESSION)


def link_order_session_load(spark: SparkSession, base: str) -> DataFrame:
    """Link between orders and the web sessions they were placed in."""
    return _link(order_session_rows(spark, base), "link_order_session", ["hub_order", "hub_session"])


def link_product_warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    """Link between products and the warehouses reporting their stock."""
    rows = loads.product_warehouse_rows(spark, base)
    return _link(rows, "link_product_warehouse", ["hub_product", "warehouse_code"])


# --- satellites ----------------------------------------------------------------------------------

REQUEST_SAT_COLUMNS = ["hub_request", spec.LOAD_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH, "times", "referrer", "url",
                       "search_engine"]
PRODUCT_SAT_COLUMNS = ["hub_product", spec.LOAD_TS, spec.VALID_FROM, spec.VERSION, spec.RECORD_SOURCE,
                       spec.CHANGE_HASH, "product_name", "brand", "category_path", "price", "is_listed"]


def sat_request_load(spark: SparkSession, base: str) -> DataFrame:
    """Insert-only request satellite in two runs, storing payload changes only."""
    return loads.request_satellite(spark, base, Workspace(spark, "sat_request_load")).select(*REQUEST_SAT_COLUMNS)


def satellite_load_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Request satellite after runs 1, 2 and a repeat of run 2: the repeat stores nothing."""
    sat = loads.request_satellite(spark, base, Workspace(spark, "satellite_load_rerun"), reruns=1)
    return sat.select(*REQUEST_SAT_COLUMNS)


def sat_product_versioned_load(spark: SparkSession, base: str) -> DataFrame:
    """Versioned product satellite from catalog deliveries, in two runs."""
    return loads.product_satellite(spark, base, Workspace(spark, "sat_product_versioned_load")).select(
        *PRODUCT_SAT_COLUMNS
    )


def sat_erp_article_load(spark: SparkSession, base: str) -> DataFrame:
    """ERP article satellite on the product hub, storing payload changes only."""
    sat = loads.erp_satellite(spark, base, Workspace(spark, "sat_erp_article_load"))
    return sat.select("hub_product", spec.LOAD_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH, "article_name",
                      "supplier_code", "purchase_price", "weight_grams", "is_blocked")


def sat_customer_load(spark: SparkSession, base: str) -> DataFrame:
    """Customer satellite from the CRM: contact and segment changes."""
    sat = loads.customer_satellite(spark, base, Workspace(spark, "sat_customer_load"))
    return sat.select("hub_customer", spec.LOAD_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH, "email", "postal_code",
                      "city", "segment")


def sat_stock_bitemporal_load(spark: SparkSession, base: str) -> DataFrame:
    """Stock satellite on load and event time: a reading that changes either axis is kept."""
    sat = loads.stock_satellite(spark, base, Workspace(spark, "sat_stock_bitemporal_load"))
    return sat.select("hub_product", spec.LOAD_TS, spec.EVENT_TS, spec.RECORD_SOURCE, spec.CHANGE_HASH,
                      "displayable_quantity", "warehouse_code")


def sat_product_warehouse_effectivity_load(spark: SparkSession, base: str) -> DataFrame:
    """Effectivity satellite of the product-warehouse link, driven by product."""
    sat = loads.effectivity_satellite(spark, base, Workspace(spark, "sat_product_warehouse_effectivity_load"))
    return sat.select("link_product_warehouse", "hub_product", spec.EVENT_TS, spec.LOAD_TS, spec.RECORD_SOURCE)


def virtual_product_satellite(spark: SparkSession, base: str) -> DataFrame:
    """The product satellite as a view over the catalog: a load into an empty target."""
    rows = keyed_rows(spark, base, "product_feed")

    def satellite(stage):
        return vault_ops.load_versioned_satellite(stage, None, "hub_product", list(shop.PRODUCT_PAYLOAD)).select(
            *PRODUCT_SAT_COLUMNS
        )

    return virtual_layer(satellite, "virtual_product_satellite", rows)


def vault_sliced_load_equivalence(spark: SparkSession, base: str) -> DataFrame:
    """Load product hub and satellite once per delivery day and once in all; count differences."""
    ws = Workspace(spark, "vault_sliced_load_equivalence")
    # The keyed catalog, stored once by delivery day, so each daily load reads only its day.
    keyed_catalog = keyed_rows(spark, base, "product_feed").withColumn("_day", F.to_date(spec.SRC_LOAD))
    rows = ws.write(keyed_catalog, "keyed_catalog", partition_by=["_day"])
    days = [r[0] for r in rows.select("_day").distinct().orderBy("_day").collect()]
    keys = ["shop_code", "sku"]
    payload = list(shop.PRODUCT_PAYLOAD)
    hub = sat = None
    for i, day in enumerate(days):
        part = rows.where(F.col("_day") == F.lit(day)).drop("_day")
        run_ts = _dt.datetime.combine(day, _dt.time(6))
        hub = ws.write(stored(vault_ops.load_hub(part, hub, "hub_product", keys, run_ts)), f"hub_{i}")
        new = vault_ops.load_versioned_satellite(part, sat, "hub_product", payload)
        sat = ws.write(new, "sat_sliced") if sat is None else ws.append(new, "sat_sliced")
    once = rows.drop("_day")
    hub_once = stored(vault_ops.load_hub(once, None, "hub_product", keys, RUN_2))
    sat_once = vault_ops.load_versioned_satellite(once, None, "hub_product", payload)
    hub_cols = ["hub_product", *keys, spec.LOAD_TS, spec.RECORD_SOURCE]
    sat_cols = PRODUCT_SAT_COLUMNS

    def compare(target, sliced, whole, cols):
        a, b = sliced.select(*cols), whole.select(*cols)
        diff = a.exceptAll(b).count() + b.exceptAll(a).count()
        return (target, sliced.count(), whole.count(), diff)

    rows_out = [compare("hub", hub, hub_once, hub_cols), compare("satellite", sat, sat_once, sat_cols)]
    return spark.createDataFrame(rows_out, "target string, rows_sliced bigint, rows_once bigint, differing bigint")


# --- readers ----------------------------------------------------------------------------------------


def sat_product_current(spark: SparkSession, base: str) -> DataFrame:
    """Current catalog state per product from the versioned product satellite."""
    sat = loads.product_satellite(spark, base, Workspace(spark, "sat_product_current"))
    cur = reading.satellite_current(sat, "hub_product")
    return cur.select("hub_product", spec.VALID_FROM, spec.VERSION, "product_name", "price", "is_listed")


def sat_product_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals in load time of the product satellite's versions."""
    sat = loads.product_satellite(spark, base, Workspace(spark, "sat_product_timeline"))
    tl = reading.satellite_timeline(sat, "hub_product")
    return tl.select("hub_product", spec.LOAD_TS, spec.VERSION, interval_text(spec.VALID_FROM).alias(spec.VALID_FROM),
                     interval_text(spec.VALID_TO).alias(spec.VALID_TO), spec.IS_CURRENT, "price")


def stock_timeline(sat: DataFrame) -> DataFrame:
    return reading.effectivity_timeline(sat, "hub_product")


def stock_event_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Business-time validity of stored stock readings."""
    sat = loads.stock_satellite(spark, base, Workspace(spark, "stock_event_timeline"))
    tl = stock_timeline(sat)
    return tl.select("hub_product", spec.LOAD_TS, spec.EVENT_TS, interval_text(spec.VALID_FROM).alias(spec.VALID_FROM),
                     interval_text(spec.VALID_TO).alias(spec.VALID_TO), "displayable_quantity")


def effectivity_product_warehouse_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Which warehouse supplied each product over business time."""
    sat = loads.effectivity_satellite(spark, base, Workspace(spark, "effectivity_product_warehouse_timeline"))
    tl = reading.effectivity_timeline(sat, "hub_product")
    return tl.select("link_product_warehouse", "hub_product", spec.LOAD_TS,
                     interval_text(spec.VALID_FROM).alias(spec.VALID_FROM),
                     interval_text(spec.VALID_TO).alias(spec.VALID_TO))


def point_in_time_product(spark: SparkSession, base: str) -> DataFrame:
    """Point-in-time table of the product hub over the daily snapshots."""
    ws = Workspace(spark, "point_in_time_product")
    hub = loads.product_hub(spark, base, ws)
    sats = {
        "product_load_ts": loads.product_satellite(spark, base, ws),
        "erp_load_ts": loads.erp_satellite(spark, base, ws),
        "stock_load_ts": loads.stock_satellite(spark, base, ws),
    }
    snapshots = landing(spark, base, "snapshot_times")
    pit = snapshots_ops.point_in_time(hub, "hub_product", snapshots, "snapshot_ts", sats)
    return ws.write(pit, "pit_product")


def record_tracking_rows(spark: SparkSession, base: str) -> DataFrame:
    """Tracking satellite of catalog products over all deliveries."""
    rows = keyed(landing(spark, base, "product_feed"), StageSpec(hash_keys={"hub_product": ("shop_code", "sku")}))
    return tracking_ops.record_tracking(rows, "hub_product", spec.SRC_LOAD, "is_full")


def record_tracking_products(spark: SparkSession, base: str) -> DataFrame:
    """Record tracking: products active per delivery, inactive when a full delivery lacks them."""
    ws = Workspace(spark, "record_tracking_products")
    return ws.write(record_tracking_rows(spark, base), "sat_product_tracking")


def product_current_with_deletions(spark: SparkSession, base: str) -> DataFrame:
    """Products whose newest tracking row is active."""
    ws = Workspace(spark, "product_current_with_deletions")
    tracking = ws.write(record_tracking_rows(spark, base), "sat_product_tracking")
    return tracking_ops.present_keys(tracking, "hub_product").select("hub_product", spec.LOAD_TS, spec.IS_FULL)


# --- the flagship: user states over time -----------------------------------------------------------


def user_state_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Which event type each user was in, and from when to when.

    Events are a condensed, versioned satellite on the user: rows with no
    time are left out, equal (user, time, event type) rows count once, and
    ties in time are broken by event id, then event type.
    """
    ev = landing(spark, base, "events").where(F.col("ts").isNotNull())
    ev = clean_keys(ev, ["user_id"])
    split = has_hot_groups(ev, ["user_id"])
    ev = ev.groupBy("user_id", "ts", "event_type").agg(F.min("event_id").alias("event_id"))
    ev = ev.withColumns({"hub_user": hash_of(ev, ["user_id"]), spec.LOAD_TS: F.col("ts")})
    ev = add_change_hash(ev, ["event_type"])
    order = [spec.LOAD_TS, "event_id", "event_type"]
    kept = vault_ops.condense_by_load(ev, "hub_user", order=order, split=split).where("_keep").drop("_keep")
    tl = reading.satellite_timeline(kept, "hub_user", order=order, split=split)
    versions = vault_ops.number_versions(tl, "hub_user", order=order, split=split)
    return versions.select(
        "hub_user", "user_id", spec.VERSION, "event_type",
        interval_text(spec.VALID_FROM).alias(spec.VALID_FROM), interval_text(spec.VALID_TO).alias(spec.VALID_TO),
    )


def hub_product_backdated_keys(spark: SparkSession, base: str) -> DataFrame:
    """Product keys that the ERP load back-dates: stored after the catalog load, but seen
    strictly earlier by the ERP; with the catalog's and the ERP's first-seen times."""
    ws = Workspace(spark, "hub_product_backdated_keys")
    keys = ["shop_code", "sku"]
    catalog = keyed_rows(spark, base, "product_feed")
    hub = ws.write(stored(vault_ops.load_hub(catalog, None, "hub_product", keys, RUN_1)), "hub_product_1")
    erp = keyed_rows(spark, base, "erp_articles")
    moved = vault_ops.backdate_first_seen(erp, hub, "hub_product", RUN_2)
    return moved.join(hub.select("hub_product", *keys, F.col(spec.LOAD_TS).alias("catalog_load_ts")), "hub_product").select(
        "hub_product", *keys, "catalog_load_ts", F.col(spec.LOAD_TS).alias("erp_load_ts"), spec.RECORD_SOURCE
    )


def hub_product_single_load(spark: SparkSession, base: str) -> DataFrame:
    """The product hub loaded once from the catalog and ERP stages together."""
    catalog = keyed_rows(spark, base, "product_feed")
    erp = keyed_rows(spark, base, "erp_articles")
    hub = vault_ops.load_hub_from_many([catalog, erp], None, "hub_product", ["shop_code", "sku"], RUN_2)
    return hub.select("hub_product", "shop_code", "sku", spec.LOAD_TS, spec.RECORD_SOURCE)
