"""The shop warehouse's standard loads, shared by the jobs that read their targets.

Each function runs its load(s) against a :class:`~strata.sources.Workspace`,
stores every intermediate target there and returns the stored final target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import ts_lit
from strata.functions.keys import add_change_hash, add_hash_key, clean_keys
from strata.operators import history as hist_ops
from strata.operators import star as star_ops
from strata.operators import vault as vault_ops
from strata.operators.stage import StageSpec, load_stage
from strata.plans import shop
from strata.plans.shop import RUN_1, RUN_2, SPLIT, before, keyed, keyed_rows, landing, stored
from strata.sources.workspace import Workspace

# --- hubs ------------------------------------------------------------------------------


def product_hub(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    """Product hub: catalog rows (run 1), then ERP rows (run 2) with back-dating."""
    keys = ["shop_code", "sku"]
    catalog = keyed_rows(spark, base, "product_feed")
    erp = keyed_rows(spark, base, "erp_articles")
    hub = ws.write(stored(vault_ops.load_hub(catalog, None, "hub_product", keys, RUN_1)), "hub_product_1")
    return ws.write(stored(vault_ops.load_hub(erp, hub, "hub_product", keys, RUN_2)), "hub_product")


# --- satellites --------------------------------------------------------------------------


def two_run_satellite(spark: SparkSession, base: str, ws: Workspace, table: str, key: str, payload,
                      name: str, reruns: int = 0) -> DataFrame:
    """Insert-only satellite: rows before the split, then all rows (and reruns of that load).

    The loader computes the change hash, after it has moved the rows.
    """
    rows = keyed_rows(spark, base, table).drop(spec.CHANGE_HASH)
    sat = ws.write(vault_ops.load_satellite(before(rows, SPLIT), None, key, list(payload)), name)
    for _ in range(1 + reruns):
        sat = ws.append(vault_ops.load_satellite(rows, sat, key, list(payload)), name)
    return sat


def request_satellite(spark: SparkSession, base: str, ws: Workspace, reruns: int = 0) -> DataFrame:
    """Insert-only request satellite: rows before the split, then all rows (and reruns)."""
    return two_run_satellite(spark, base, ws, "web_requests", "hub_request", shop.REQUEST_PAYLOAD, "sat_request",
                             reruns)


def product_satellite(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    """Versioned product satellite: rows before the split, then all rows."""
    rows = keyed_rows(spark, base, "product_feed")
    payload = list(shop.PRODUCT_PAYLOAD)
    sat = ws.write(vault_ops.load_versioned_satellite(before(rows, SPLIT), None, "hub_product", payload), "sat_product")
    return ws.append(vault_ops.load_versioned_satellite(rows, sat, "hub_product", payload), "sat_product")


def erp_satellite(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    return two_run_satellite(spark, base, ws, "erp_articles", "hub_product", shop.ERP_PAYLOAD, "sat_erp_article")


def customer_satellite(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    return two_run_satellite(spark, base, ws, "customer_accounts", "hub_customer", shop.CUSTOMER_PAYLOAD,
                             "sat_customer")


def stock_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stock readings as staged for satellites: every distinct reading, keyed."""
    return keyed_rows(spark, base, "stock_levels").withColumnRenamed(spec.SEQ_NO, "_seq").dropDuplicates(
        ["hub_product", spec.LOAD_TS]
    ).drop("_seq")


def stock_satellite(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    """Bitemporal stock satellite, one load into an empty target."""
    rows = stock_rows(spark, base)
    return ws.write(vault_ops.load_satellite(rows, None, "hub_product", list(shop.STOCK_PAYLOAD)), "sat_stock")


def product_warehouse_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stock readings keyed by product, warehouse and product-warehouse link."""
    df = landing(spark, base, "stock_levels")
    s = StageSpec(
        hash_keys={"hub_product": ("shop_code", "sku"), "link_product_warehouse": ("shop_code", "sku", "warehouse_code")},
        event_col=spec.SRC_EVENT,
    )
    return keyed(df, s)


def effectivity_satellite(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    rows = product_warehouse_rows(spark, base).dropDuplicates(["link_product_warehouse", spec.LOAD_TS])
    sat = vault_ops.load_effectivity_satellite(rows, None, "link_product_warehouse", "hub_product")
    return ws.write(sat, "sat_product_warehouse")


# --- history -----------------------------------------------------------------------------


def order_header_rows(spark: SparkSession, base: str) -> DataFrame:
    return keyed_rows(spark, base, "order_headers")


def history_loads(ws: Workspace, name: str, batches, keys: list[str], payload: list[str], **options) -> DataFrame:
    """Run type 2 history loads, storing closed and current versions apart.

    Each load reads only the current versions and writes its result once, as
    ``<name>_load_<i>`` partitioned by ``is_current``: the versions it closes
    and the new current set. The closed part of the history, which only
    grows, is never rewritten; it is the union of the loads' closed
    partitions. Returns the whole history after the last load.
    """
    current = None
    closed_parts: list[DataFrame] = []
    for i, (batch, run_ts) in enumerate(batches):
        nxt = stored(hist_ops.load_history(batch, current, keys, payload, run_ts, **options))
        written = ws.write(nxt, f"{name}_load_{i}", partition_by=[spec.IS_CURRENT])
        # Folder names come back as text; restore the flag and the column order.
        written = written.withColumn(spec.IS_CURRENT, F.col(spec.IS_CURRENT).cast("boolean")).select(*nxt.columns)
        closed_parts.append(written.where(~F.col(spec.IS_CURRENT)))
        current = written.where(F.col(spec.IS_CURRENT))
    columns = current.columns
    out = current
    for part in closed_parts:
        out = out.unionByName(part.select(*columns))
    return out


def order_history(spark: SparkSession, base: str, ws: Workspace, runs=((SPLIT, RUN_1), (None, RUN_2))) -> DataFrame:
    """Type 2 order history: one load per (upper bound of dss_load_datetime, run time)."""
    rows = order_header_rows(spark, base)
    batches = [(rows if upper is None else before(rows, upper, spec.SRC_LOAD), run_ts) for upper, run_ts in runs]
    return history_loads(ws, "order_history", batches, ["order_id"], list(shop.ORDER_PAYLOAD))


def customer_rows(spark: SparkSession, base: str) -> DataFrame:
    return keyed_rows(spark, base, "customer_accounts")


def customer_history(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    """Type 2 customer history on cleaned customer numbers, in two loads."""
    rows = customer_rows(spark, base)
    batches = [(before(rows, SPLIT), RUN_1), (rows, RUN_2)]
    return history_loads(ws, "customer_history", batches, ["customer_no"], list(shop.CUSTOMER_PAYLOAD),
                         first_from=shop.CUSTOMER_FIRST_FROM)


# --- star schema -------------------------------------------------------------------------

PRODUCT_DIM_ATTRS = ["product_name", "brand", "category_path", "price", "is_listed"]
CUSTOMER_DIM_ATTRS = ["shop_code", "email", "city", "country_code", "segment"]


def empty_like(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def product_dim_stage(spark: SparkSession, base: str, upper=None, lower=None) -> DataFrame:
    df = landing(spark, base, "product_feed")
    if upper is not None:
        df = df.where(F.col(spec.SRC_LOAD) < ts_lit(upper))
    if lower is not None:
        df = df.where(F.col(spec.SRC_LOAD) >= ts_lit(lower))
    s = StageSpec(business_key=("shop_code", "sku"), hash_keys={"hub_product": ("shop_code", "sku")},
                  change_hash=shop.PRODUCT_PAYLOAD)
    return load_stage(df, s, RUN_1)


def empty_product_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "product_key bigint, shop_code string, sku string, product_name string, brand string, "
        "category_path string, price decimal(18,2), is_listed boolean, load_ts timestamp_ntz, "
        "change_hash string, created_at timestamp_ntz, updated_at timestamp_ntz",
    )


def load_product_dim(stage: DataFrame, dim: DataFrame, run_ts) -> DataFrame:
    return star_ops.load_dimension(stage, dim, ["shop_code", "sku"], "product_key", PRODUCT_DIM_ATTRS, run_ts)


def product_dimension_run1(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    nxt = load_product_dim(product_dim_stage(spark, base, upper=SPLIT), empty_product_dim(spark), RUN_1)
    return ws.write(stored(nxt), "dim_product_1")


def product_dimension(spark: SparkSession, base: str, ws: Workspace, with_summary: bool = False):
    """Product dimension after both runs (and the next state of run 2 if asked)."""
    dim1 = product_dimension_run1(spark, base, ws)
    nxt = load_product_dim(product_dim_stage(spark, base, lower=SPLIT), dim1, RUN_2)
    nxt = ws.write(nxt, "dim_product_2_actions")
    dim = stored(nxt)
    return (dim, nxt) if with_summary else dim


def customer_dim_stage(spark: SparkSession, base: str, upper=None, lower=None) -> DataFrame:
    df = landing(spark, base, "customer_accounts")
    if upper is not None:
        df = df.where(F.col(spec.SRC_LOAD) < ts_lit(upper))
    if lower is not None:
        df = df.where(F.col(spec.SRC_LOAD) >= ts_lit(lower))
    s = StageSpec(business_key=("customer_no",), hash_keys={"hub_customer": ("customer_no",)})
    return load_stage(df, s, RUN_1)


def empty_customer_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "customer_key bigint, customer_no string, shop_code string, email string, city string, "
        "country_code string, segment string, load_ts timestamp_ntz, created_at timestamp_ntz, "
        "updated_at timestamp_ntz",
    )


def load_customer_dim(stage: DataFrame, dim: DataFrame, run_ts) -> DataFrame:
    return star_ops.load_dimension(stage, dim, ["customer_no"], "customer_key", CUSTOMER_DIM_ATTRS, run_ts,
                                   hash_col=None)


def customer_dimension(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    dim = empty_customer_dim(spark)
    for i, (stage, run_ts) in enumerate(
        ((customer_dim_stage(spark, base, upper=SPLIT), RUN_1), (customer_dim_stage(spark, base, lower=SPLIT), RUN_2))
    ):
        dim = ws.write(stored(load_customer_dim(stage, dim, run_ts)), f"dim_customer_{i}")
    return dim


def line_stage(spark: SparkSession, base: str, upper=None, lower=None) -> DataFrame:
    """Order lines of one run, staged."""
    df = landing(spark, base, "order_lines")
    if upper is not None:
        df = df.where(F.col(spec.SRC_LOAD) < ts_lit(upper))
    if lower is not None:
        df = df.where(F.col(spec.SRC_LOAD) >= ts_lit(lower))
    return staged_lines(df)


def staged_lines(df: DataFrame) -> DataFrame:
    """Landed order lines: newest per (order_id, line_no), sku cleaned, change hash."""
    s = StageSpec(business_key=("order_id", "line_no"))
    stage = load_stage(df, s, RUN_1)
    stage = clean_keys(stage, ["shop_code", "sku"])
    stage = add_change_hash(stage, shop.LINE_PAYLOAD)
    net = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    return stage.withColumn("net_amount", net.cast("decimal(18,2)"))


LINE_FACT_COLUMNS = ["order_id", "line_no", "shop_code", "sku", "quantity", "unit_price", "discount_amount", "net_amount"]


def order_line_fact(spark: SparkSession, base: str, ws: Workspace, replace: bool = False) -> DataFrame:
    """Order line fact after two runs, upserted (or replaced) per run."""
    load = star_ops.replace_changed_facts if replace else star_ops.upsert_fact
    fact = None
    for i, (stage, run_ts) in enumerate(
        ((line_stage(spark, base, upper=SPLIT), RUN_1), (line_stage(spark, base, lower=SPLIT), RUN_2))
    ):
        fact = ws.write(stored(load(stage, fact, ["order_id", "line_no"], LINE_FACT_COLUMNS, run_ts)), f"fact_lines_{i}")
    return fact


def order_datetimes(spark: SparkSession, base: str) -> DataFrame:
    """One order time per order (constant across an order's header rows)."""
    return landing(spark, base, "order_headers").groupBy("order_id").agg(F.max("order_datetime").alias("order_datetime"))


def add_product_hash(df: DataFrame) -> DataFrame:
    return add_hash_key(df, "hub_product", ["shop_code", "sku"])

