"""Star-schema jobs of the shop warehouse: dimensions, facts and early-arriving facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.functions.keys import clean_key, clean_keys
from strata.functions.times import interval_text
from strata.operators import star as star_ops
from strata.operators.audit import load_summary
from strata.operators.stage import (
    Lookup,
    StageSpec,
    keep_latest,
    latest_load_time,
    lookup_keys,
    lookup_keys_between,
    with_system_columns,
)
from strata.operators.stage import cube_projection
from strata.plans import loads
from strata.plans.shop import RUN_1, RUN_2, landing, stored
from strata.sources.workspace import Workspace

PRODUCT_DIM_COLUMNS = ["product_key", "shop_code", "sku", "product_name", "brand", "category_path", "price",
                       "is_listed", spec.LOAD_TS, spec.CHANGE_HASH, spec.CREATED_AT, spec.UPDATED_AT]


def _ts_text(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: interval_text(c) for c in cols})


def dim_product_load(spark: SparkSession, base: str) -> DataFrame:
    """Type 1 product dimension after two runs."""
    dim = loads.product_dimension(spark, base, Workspace(spark, "dim_product_load"))
    return _ts_text(dim.select(*PRODUCT_DIM_COLUMNS), [spec.LOAD_TS])


def load_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows inserted, updated, kept and deleted by run 2 of the product dimension."""
    ws = Workspace(spark, "load_run_summary")
    dim1 = loads.product_dimension_run1(spark, base, ws)
    stage = loads.product_dim_stage(spark, base, lower=loads.SPLIT)
    nxt = ws.write(loads.load_product_dim(stage, dim1, RUN_2), "dim_product_2")
    # A stored key counts as kept only when the stage offered it unchanged.
    offered = nxt.join(stage.select("shop_code", "sku").distinct(), ["shop_code", "sku"], "left_semi")
    counted = nxt.where(F.col(spec.ACTION) != spec.KEEP).unionByName(offered.where(F.col(spec.ACTION) == spec.KEEP))
    return load_summary(counted)


def dim_customer_load(spark: SparkSession, base: str) -> DataFrame:
    """Type 1 customer dimension without a change hash: a differing load time overwrites."""
    dim = loads.customer_dimension(spark, base, Workspace(spark, "dim_customer_load"))
    cols = ["customer_key", "customer_no", "shop_code", "email", "city", "country_code", "segment", spec.LOAD_TS,
            spec.CREATED_AT, spec.UPDATED_AT]
    return _ts_text(dim.select(*cols), [spec.LOAD_TS])


def dim_shop_load(spark: SparkSession, base: str) -> DataFrame:
    """Shop dimension keyed by the source system's shop id, plus the unknown member."""
    ws = Workspace(spark, "dim_shop_load")
    shops = landing(spark, base, "shops").withColumns(
        {spec.LOAD_TS: F.col(spec.SRC_LOAD), spec.RECORD_SOURCE: F.col(spec.SRC_SOURCE)}
    )
    attrs = ["shop_name", "country_code", "currency", "time_zone"]
    empty = spark.createDataFrame(
        [], "shop_key int, shop_code string, shop_name string, country_code string, currency string, "
            "time_zone string, load_ts timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    )
    nxt = star_ops.load_dimension(shops, empty, ["shop_code"], "shop_key", attrs, RUN_2, hash_col=None,
                                  source_key="shop_id")
    dim = ws.write(stored(nxt), "dim_shop")
    return dim.select("shop_key", "shop_code", *attrs)


def dim_product_reporting(spark: SparkSession, base: str) -> DataFrame:
    """Product dimension for reporting: missing attributes show a default."""
    dim = loads.product_dimension(spark, base, Workspace(spark, "dim_product_reporting"))
    defaults = {"product_name": "unknown", "brand": "unknown", "category_path": "unknown", "price": 0, "is_listed": False}
    return cube_projection(dim, defaults).select("product_key", "shop_code", "sku", "product_name", "brand",
                                                 "category_path", "price", "is_listed")


# --- facts -----------------------------------------------------------------------------------

FACT_COLUMNS = ["order_id", "line_no", "sku", "quantity", "unit_price", "discount_amount", "net_amount",
                spec.CREATED_AT, spec.UPDATED_AT]


def fact_order_lines_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Order line fact in two runs: changed lines overwritten in place, new lines inserted."""
    return loads.order_line_fact(spark, base, Workspace(spark, "fact_order_lines_upsert")).select(*FACT_COLUMNS)


def fact_order_lines_replace(spark: SparkSession, base: str) -> DataFrame:
    """Order line fact in two runs: changed lines deleted and inserted anew."""
    fact = loads.order_line_fact(spark, base, Workspace(spark, "fact_order_lines_replace"), replace=True)
    return fact.select(*FACT_COLUMNS)


def fact_daily_traffic_reload(spark: SparkSession, base: str) -> DataFrame:
    """Daily traffic per shop from an aggregated stage, replacing the whole fact."""
    df = landing(spark, base, "web_requests")
    stage = df.groupBy(clean_key("shop_code", df.schema["shop_code"].dataType).alias("shop_code"),
                       F.to_date(spec.SRC_LOAD).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("sid").alias("sessions"),
        F.sum("times").cast("long").alias("hits"),
    )
    fact = star_ops.reload_fact(stage, RUN_2).drop(spec.UPDATED_AT)
    return Workspace(spark, "fact_daily_traffic_reload").write(fact, "fact_daily_traffic")


# --- early-arriving facts ---------------------------------------------------------------------


def keyed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines (newest per key) with the customer of the order's newest header."""
    lines = with_system_columns(landing(spark, base, "order_lines"), StageSpec())
    lines = keep_latest(clean_keys(lines, ["order_id", "line_no"]), ["order_id", "line_no"])
    lines = clean_keys(lines, ["shop_code", "sku"])
    headers = with_system_columns(landing(spark, base, "order_headers"), StageSpec())
    headers = keep_latest(clean_keys(headers, ["order_id"]), ["order_id"]).select(
        "order_id", F.col("customer_no").alias("_raw_customer"), F.col(spec.LOAD_TS).alias("_header_ts")
    )
    joined = lines.join(headers, "order_id", "left")
    customer = F.when(F.col("_raw_customer").isNotNull(), clean_key("_raw_customer", joined.schema["_raw_customer"].dataType))
    return joined.withColumns(
        {"customer_no": customer, spec.LOAD_TS: latest_load_time([spec.LOAD_TS, "_header_ts"])}
    ).drop("_raw_customer", "_header_ts")


def _lookups(lines: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return lookup_keys(lines, [
        Lookup(dim_product, {"shop_code": "shop_code", "sku": "sku"}, "product_key", "product_key"),
        Lookup(dim_customer, {"customer_no": "customer_no"}, "customer_key", "customer_key"),
    ])


def keyed_line_stage(spark: SparkSession, base: str, ws: Workspace, dim_product: DataFrame, dim_customer: DataFrame,
                     run_ts=RUN_2):
    """Line stage with dimension keys; unknown members get placeholders first.

    Returns (stage, product dimension, customer dimension), all as stored.
    """
    lines = _lookups(keyed_lines(spark, base), dim_product, dim_customer)
    lines = ws.write(lines, "stage_lines_looked_up")
    new_products = star_ops.infer_members(lines.where(F.col("product_key") == spec.ZERO_KEY), dim_product,
                                          ["shop_code", "sku"], "product_key", run_ts)
    dim_product = _append(ws, dim_product, new_products, "dim_product_filled")
    unresolved_customers = lines.where((F.col("customer_key") == spec.ZERO_KEY) & F.col("customer_no").isNotNull())
    new_customers = star_ops.infer_members(unresolved_customers, dim_customer, ["customer_no"], "customer_key", run_ts,
                                           hash_col=None)
    dim_customer = _append(ws, dim_customer, new_customers, "dim_customer_filled")
    stage = star_ops.resolve_missing_keys(lines, dim_product, {"shop_code": "shop_code", "sku": "sku"}, "product_key",
                                          "product_key", run_ts)
    stage = star_ops.resolve_missing_keys(stage, dim_customer, {"customer_no": "customer_no"}, "customer_key",
                                          "customer_key", run_ts)
    return ws.write(stage, "stage_order_lines"), dim_product, dim_customer


def _append(ws: Workspace, dim: DataFrame, new: DataFrame, name: str) -> DataFrame:
    return ws.write(stored(dim).unionByName(new.select(*stored(dim).columns)), name)


def stage_order_lines_keyed(spark: SparkSession, base: str) -> DataFrame:
    """Order lines keyed to product and customer members, with placeholders for unknown ones."""
    ws = Workspace(spark, "stage_order_lines_keyed")
    dim_product = loads.product_dimension(spark, base, ws)
    dim_customer = loads.customer_dimension(spark, base, ws)
    stage, _, _ = keyed_line_stage(spark, base, ws, dim_product, dim_customer)
    return stage.select("order_id", "line_no", "product_key", "customer_key", "quantity", "unit_price",
                        "discount_amount", spec.LOAD_TS)


def dimension_placeholder_fill(spark: SparkSession, base: str) -> DataFrame:
    """Placeholders made for products first seen on order lines keep their key when the catalog fills them in."""
    ws = Workspace(spark, "dimension_placeholder_fill")
    dim1 = loads.product_dimension_run1(spark, base, ws)
    dim_customer = loads.customer_dimension(spark, base, ws)
    _, dim_filled, _ = keyed_line_stage(spark, base, ws, dim1, dim_customer, run_ts=RUN_1)
    stage = loads.product_dim_stage(spark, base, lower=loads.SPLIT)
    dim = ws.write(stored(loads.load_product_dim(stage, dim_filled, RUN_2)), "dim_product_final")
    cols = ["product_key", "shop_code", "sku", "product_name", "price", spec.LOAD_TS, spec.CHANGE_HASH]
    return _ts_text(dim.select(*cols), [spec.LOAD_TS])


def unresolved_lookup_report(spark: SparkSession, base: str) -> DataFrame:
    """Order lines whose product or customer has no dimension member, before placeholders."""
    ws = Workspace(spark, "unresolved_lookup_report")
    dim_product = loads.product_dimension(spark, base, ws)
    dim_customer = loads.customer_dimension(spark, base, ws)
    lines = _lookups(keyed_lines(spark, base), dim_product, dim_customer)
    miss_p = F.col("product_key") == spec.ZERO_KEY
    guest = F.col("customer_no").isNull()
    miss_c = (F.col("customer_key") == spec.ZERO_KEY) & ~guest
    agg = lines.agg(
        F.count_distinct(F.when(miss_p, F.struct("shop_code", "sku"))).alias("p_keys"),
        F.count_if(miss_p).alias("p_lines"),
        F.count_distinct(F.when(miss_c, F.col("customer_no"))).alias("c_keys"),
        F.count_if(miss_c).alias("c_lines"),
        F.count_if(guest).alias("c_guests"),
    )
    return agg.selectExpr(
        "stack(2, 'product', p_keys, p_lines, cast(0 as bigint), 'customer', c_keys, c_lines, c_guests) "
        "as (dimension, missing_keys, lines, guest_lines)"
    )


def order_lines_product_version_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with the product version in force when the order was placed."""
    from strata.operators import reading

    ws = Workspace(spark, "order_lines_product_version_lookup")
    fact = loads.order_line_fact(spark, base, ws)
    sat = loads.product_satellite(spark, base, ws)
    timeline = reading.satellite_timeline(sat, "hub_product")
    lines = loads.add_product_hash(fact).join(loads.order_datetimes(spark, base), "order_id", "left")
    # Versions adjoin, so the version in force is the latest one started by the order time.
    joined = reading.as_of(lines, timeline, ["hub_product"], "order_datetime", spec.VALID_FROM,
                           {"product_version": spec.VERSION, "price_then": "price"}, right_order=[spec.LOAD_TS])
    return joined.select(
        "order_id", "line_no",
        F.coalesce(F.col("product_version"), F.lit(-1)).cast("int").alias("product_version"),
        "price_then",
    )


def dim_product_changes_run2(spark: SparkSession, base: str) -> DataFrame:
    """Products that run 2 overwrites: run 2's stage rows whose key the dimension holds
    after run 1 with a different change hash, with the old and new hash."""
    ws = Workspace(spark, "dim_product_changes_run2")
    dim1 = loads.product_dimension_run1(spark, base, ws)
    stage = loads.product_dim_stage(spark, base, lower=loads.SPLIT)
    changed = star_ops.changed_by_hash(stage, dim1, ["shop_code", "sku"])
    old = dim1.select("shop_code", "sku", "product_key", F.col(spec.CHANGE_HASH).alias("old_hash"))
    return changed.join(old, ["shop_code", "sku"]).select(
        "product_key", "shop_code", "sku", "old_hash", F.col(spec.CHANGE_HASH).alias("new_hash"), spec.LOAD_TS
    )


def dim_customer_overwrites_run2(spark: SparkSession, base: str) -> DataFrame:
    """Customers that run 2 overwrites without a change hash: any differing load time,
    older ones included."""
    ws = Workspace(spark, "dim_customer_overwrites_run2")
    dim = loads.empty_customer_dim(spark)
    dim1 = ws.write(stored(loads.load_customer_dim(loads.customer_dim_stage(spark, base, upper=loads.SPLIT), dim, RUN_1)),
                    "dim_customer_1")
    stage = loads.customer_dim_stage(spark, base, lower=loads.SPLIT)
    changed = star_ops.changed_by_load_time(stage, dim1, ["customer_no"])
    old = dim1.select("customer_no", "customer_key", F.col(spec.LOAD_TS).alias("stored_load_ts"))
    return changed.join(old, "customer_no").select("customer_key", "customer_no", "stored_load_ts",
                                                   F.col(spec.LOAD_TS).alias("new_load_ts"))


def orders_customer_version(spark: SparkSession, base: str) -> DataFrame:
    """Each order with the key of the customer version in force when it was placed.

    Looks up the type 2 customer dimension by customer number and validity
    range; guests and customers without a version then get -1.
    """
    from strata.plans.history import customer_version_dimension

    ws = Workspace(spark, "orders_customer_version")
    dim = customer_version_dimension(spark, base, ws)
    orders = with_system_columns(landing(spark, base, "order_headers"), StageSpec())
    orders = keep_latest(clean_keys(orders, ["order_id"]), ["order_id"])
    orders = orders.withColumn(
        "customer_no", F.when(F.col("customer_no").isNotNull(), clean_key("customer_no", orders.schema["customer_no"].dataType))
    )
    looked = lookup_keys_between(orders, dim, {"customer_no": "customer_no"}, "order_datetime",
                                 "customer_version_key", "customer_version_key")
    return looked.select("order_id", "customer_no", "order_datetime", "customer_version_key")
