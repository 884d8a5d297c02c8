"""Reports and audits over the shop warehouse."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.keys import clean_key, clean_keys
from strata.functions.times import plus_micros, ts_lit
from strata.operators import audit
from strata.operators import history as hist_ops
from strata.operators import reading
from strata.operators import snapshots as snapshots_ops
from strata.operators import vault as vault_ops
from strata.operators.stage import StageSpec, keep_latest, with_system_columns
from strata.plans import loads, shop
from strata.plans.shop import RUN_1, RUN_2, keyed, keyed_rows, landing
from strata.plans.staging import web_request_stage
from strata.plans.vault import order_session_rows, stock_timeline
from strata.sources.workspace import Workspace

# Span of the data for stock-out accounting, [start, end).
DATA_SPAN = (_dt.datetime(2026, 3, 2), _dt.datetime(2026, 5, 1))
LANDING_TABLES = ["web_requests", "product_feed", "erp_articles", "stock_levels", "order_headers", "order_lines",
                  "customer_accounts"]
MONEY = "decimal(28,2)"


def _hours(start, end) -> F.Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


# --- revenue ------------------------------------------------------------------------------------


def revenue_by_category_month(spark: SparkSession, base: str) -> DataFrame:
    """Net order line revenue per order month and product category."""
    ws = Workspace(spark, "revenue_by_category_month")
    fact = loads.order_line_fact(spark, base, ws)
    dim = loads.product_dimension(spark, base, ws).select("shop_code", "sku", "category_path")
    lines = fact.join(loads.order_datetimes(spark, base), "order_id", "inner")
    lines = lines.join(dim, ["shop_code", "sku"], "left")
    return (
        lines.groupBy(
            F.date_format("order_datetime", "yyyy-MM").alias("month"),
            F.coalesce(F.col("category_path"), F.lit("unknown")).alias("category_path"),
        )
        .agg(
            F.sum("net_amount").cast(MONEY).alias("net_revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def revenue_by_customer_city_as_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Order value per customer city as the city stood when each order was placed."""
    ws = Workspace(spark, "revenue_by_customer_city_as_ordered")
    orders = hist_ops.history_current(loads.order_history(spark, base, ws)).select("order_id", "customer_no",
                                                                                    "total_price")
    orders = orders.join(loads.order_datetimes(spark, base), "order_id", "left")
    orders = orders.withColumn(
        "_customer", F.when(F.col("customer_no").isNotNull(), clean_key("customer_no", orders.schema["customer_no"].dataType))
    )
    # Customer versions adjoin, so the version in force is the latest one started by the order time.
    cust = loads.customer_history(spark, base, ws).withColumnRenamed("customer_no", "_customer")
    joined = reading.as_of(orders, cust, ["_customer"], "order_datetime", spec.VALID_FROM, {"city": "city"},
                           right_order=[spec.LOAD_TS])
    return joined.groupBy(F.coalesce(F.col("city"), F.lit("unknown")).alias("city")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(MONEY).alias("order_value")
    )


def stock_at_order_time(spark: SparkSession, base: str) -> DataFrame:
    """Displayable stock of each ordered product when the order was placed."""
    ws = Workspace(spark, "stock_at_order_time")
    fact = loads.order_line_fact(spark, base, ws)
    lines = loads.add_product_hash(fact).join(loads.order_datetimes(spark, base), "order_id", "inner")
    # Stock intervals adjoin (a tied reading's is empty), so the reading in force is the
    # latest one started by the order time, ties going to the later load.
    tl = stock_timeline(loads.stock_satellite(spark, base, ws))
    joined = reading.as_of(lines, tl, ["hub_product"], "order_datetime", spec.VALID_FROM,
                           {"stock_then": "displayable_quantity"}, right_order=[spec.LOAD_TS])
    return joined.select("order_id", "line_no", "stock_then",
                         F.coalesce(F.col("stock_then") == 0, F.lit(False)).alias("out_of_stock"))


def session_attribution_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders and their value per search engine that brought the order's web session."""
    ws = Workspace(spark, "session_attribution_orders")
    orders = hist_ops.history_current(loads.order_history(spark, base, ws)).select("order_id", "total_price")
    # Orders whose header names no session have no session key.
    links = order_session_rows(spark, base).groupBy("order_id").agg(
        F.min(F.when(F.col("has_session"), F.col("hub_session"))).alias("hub_session")
    )
    requests = keyed_rows(spark, base, "web_requests").where(F.trim(F.col("search_engine")) != "")
    engines = requests.groupBy("hub_session").agg(
        F.min_by(F.lower(F.trim("search_engine")), F.struct(spec.LOAD_TS, "request_id")).alias("_engine")
    )
    joined = orders.join(links, "order_id", "left").join(engines, "hub_session", "left")
    engine = F.when(F.col("hub_session").isNull(), F.lit("none")).otherwise(F.coalesce("_engine", F.lit("direct")))
    return joined.groupBy(engine.alias("engine")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(MONEY).alias("order_value")
    )


def open_orders_by_status(spark: SparkSession, base: str) -> DataFrame:
    """Orders and value by current status and shop."""
    ws = Workspace(spark, "open_orders_by_status")
    cur = hist_ops.history_current(loads.order_history(spark, base, ws)).select("order_id", "order_status", "total_price")
    headers = with_system_columns(landing(spark, base, "order_headers"), StageSpec())
    shops = keep_latest(headers, ["order_id"]).select("order_id", "shop_code")
    shops = clean_keys(shops, ["shop_code"])
    return cur.join(shops, "order_id", "left").groupBy("shop_code", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast(MONEY).alias("order_value")
    )


def order_status_durations(spark: SparkSession, base: str) -> DataFrame:
    """How long orders stay in each status, from closed versions of the order history."""
    hist = loads.order_history(spark, base, Workspace(spark, "order_status_durations"))
    closed = hist.where(~F.col(spec.IS_CURRENT))
    hours = _hours(F.col(spec.LOAD_TS), plus_micros(spec.VALID_TO, 1))
    return closed.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("closed_versions"), F.avg(hours).alias("avg_hours"), F.max(hours).alias("max_hours")
    )


def customer_segment_snapshot_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers per segment at each daily snapshot, from the customer history."""
    hist = loads.customer_history(spark, base, Workspace(spark, "customer_segment_snapshot_counts"))
    snapshots = landing(spark, base, "snapshot_times").select("snapshot_ts")
    counts = snapshots_ops.count_in_force(hist, ["segment"], snapshots, "snapshot_ts")
    return counts.select("snapshot_ts", "segment", F.col("count").alias("customers"))


def product_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price changes per product over the versioned product satellite."""
    from strata.operators.sequence import neighbors

    sat = loads.product_satellite(spark, base, Workspace(spark, "product_price_changes"))
    n = neighbors(sat.select("hub_product", spec.VERSION, "price"), ["hub_product"], [spec.VERSION], prev=["price"],
                  prev_prefix="_p_")
    changed = (F.col(spec.VERSION) > 1) & ~F.col("price").eqNullSafe(F.col("_p_price"))
    out = n.groupBy("hub_product").agg(
        F.count_if(changed).alias("price_changes"),
        F.min_by("price", spec.VERSION).alias("first_price"),
        F.max_by("price", spec.VERSION).alias("last_price"),
    )
    return out.where(F.col("price_changes") > 0)


def stock_out_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours each product showed zero displayable stock within the data span."""
    tl = stock_timeline(loads.stock_satellite(spark, base, Workspace(spark, "stock_out_hours")))
    start, end = ts_lit(DATA_SPAN[0]), ts_lit(DATA_SPAN[1])
    zero = tl.where((F.col("displayable_quantity") == 0) & (F.col(spec.VALID_TO) >= F.col(spec.VALID_FROM)))
    lo = F.greatest(F.col(spec.VALID_FROM), start)
    hi = F.least(plus_micros(spec.VALID_TO, 1), end)
    clipped = zero.withColumn("_h", F.when(hi > lo, _hours(lo, hi)).otherwise(F.lit(0.0)))
    return (
        clipped.where(F.col("_h") > 0)
        .groupBy("hub_product")
        .agg(F.sum("_h").alias("zero_hours"), F.count(F.lit(1)).alias("intervals"))
    )


def daily_search_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Requests and sessions per day and normalised search engine."""
    stage = web_request_stage(spark, base, mark=spec.MIN_TS)
    engine = F.coalesce(F.nullif(F.lower(F.trim("search_engine")), F.lit("")), F.lit("none"))
    return stage.groupBy(F.to_date(spec.LOAD_TS).alias("day"), engine.alias("engine")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("shop_code", "session_id").alias("sessions")
    )


def top_sessions_by_requests(spark: SparkSession, base: str) -> DataFrame:
    """The ten session keys with most request rows (hot keys that skew loads)."""
    rows = keyed_rows(spark, base, "web_requests")
    counts = rows.groupBy("shop_code", "session_id").agg(F.count(F.lit(1)).alias("rows"))
    total = rows.count()
    top = counts.orderBy(F.col("rows").desc(), "shop_code", "session_id").limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), "shop_code", "session_id")))
    return ranked.select(
        F.col("rank").cast("int"), "shop_code", "session_id", "rows", (F.col("rows") / F.lit(float(total))).alias("share")
    )


def late_stock_readings(spark: SparkSession, base: str) -> DataFrame:
    """Stock readings that landed more than a day after they were counted, per shop."""
    df = landing(spark, base, "stock_levels").distinct()
    df = clean_keys(df, ["shop_code"])
    delay = F.timestamp_diff("MICROSECOND", F.col(spec.SRC_EVENT), F.col(spec.SRC_LOAD))
    late = delay > F.lit(24 * 3_600_000_000)
    return (
        df.groupBy("shop_code")
        .agg(
            F.count_if(late).alias("late_rows"),
            F.count(F.lit(1)).alias("all_rows"),
            F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
        .where(F.col("late_rows") > 0)
    )


def orphan_order_rows(spark: SparkSession, base: str) -> DataFrame:
    """Order lines without a header and headers without a line."""
    lines = landing(spark, base, "order_lines").select("order_id")
    headers = landing(spark, base, "order_headers").select("order_id")
    a = lines.join(headers.distinct(), "order_id", "left_anti").agg(
        F.lit("line_without_header").alias("kind"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("rows"),
    )
    b = headers.join(lines.distinct(), "order_id", "left_anti").agg(
        F.lit("header_without_line").alias("kind"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("rows"),
    )
    return a.unionByName(b)


# --- audits ------------------------------------------------------------------------------------


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Exactly repeated rows per landing table."""
    parts = [
        audit.duplicate_rows(landing(spark, base, t)).select(F.lit(t).alias("table_name"), "rows", "distinct_rows",
                                                             "repeated_rows", "deliveries_affected")
        for t in LANDING_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_not_null_landing(spark: SparkSession, base: str) -> DataFrame:
    """Nulls and blanks in hash-key sources and system columns of the web request landing table."""
    cols = ["shop_code", "sid", "request_id", spec.SRC_LOAD, spec.SRC_SEQ, spec.SRC_SOURCE]
    return audit.audit_not_null(landing(spark, base, "web_requests"), cols)


def audit_unique_keys(spark: SparkSession, base: str) -> DataFrame:
    """Order line keys delivered more than once: exact repeats versus conflicting versions."""
    return audit.audit_unique_keys(landing(spark, base, "order_lines"), ["order_id", "line_no"],
                                   ["quantity", "unit_price", "discount_amount", "sku"])


def audit_change_hash(spark: SparkSession, base: str) -> DataFrame:
    """Recompute the stored product satellite's change hashes and count mismatches."""
    sat = loads.product_satellite(spark, base, Workspace(spark, "audit_change_hash"))
    return audit.audit_change_hash(sat, list(shop.PRODUCT_PAYLOAD))


def history_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Invariants of the order and customer histories: one current version per key,
    versions 1, 2, 3 without gaps, and intervals that adjoin."""
    ws = Workspace(spark, "history_integrity_check")
    orders = audit.audit_history(loads.order_history(spark, base, ws), ["order_id"])
    customers = audit.audit_history(loads.customer_history(spark, base, ws), ["customer_no"])
    return orders.select(F.lit("order_history").alias("target"), "*").unionByName(
        customers.select(F.lit("customer_history").alias("target"), "*")
    )


OPEN_STATUSES = ["new", "paid", "shipped"]


def fact_open_orders_daily(spark: SparkSession, base: str) -> DataFrame:
    """Periodic snapshot fact: open orders and their value per shop at each daily snapshot.

    An order is open at a snapshot when its history version in force then has
    status new, paid or shipped; the shop is the cleaned shop of the order's
    newest header row. Value sums total_price of the versions in force (null
    prices count as zero).
    """
    ws = Workspace(spark, "fact_open_orders_daily")
    hist = loads.order_history(spark, base, ws).where(F.col("order_status").isin(OPEN_STATUSES))
    headers = with_system_columns(landing(spark, base, "order_headers"), StageSpec())
    shops = clean_keys(keep_latest(headers, ["order_id"]).select("order_id", "shop_code"), ["shop_code"])
    versions = hist.join(shops, "order_id", "left")
    snapshots = landing(spark, base, "snapshot_times").select("snapshot_ts")
    counts = snapshots_ops.count_in_force(versions, ["shop_code"], snapshots, "snapshot_ts",
                                    measures={"open_value": "total_price"})
    return counts.select("snapshot_ts", "shop_code", F.col("count").alias("open_orders"),
                         F.col("open_value").cast(MONEY).alias("open_value"))


def newest_headers(spark: SparkSession, base: str) -> DataFrame:
    """Each order's newest header row, with its shop cleaned."""
    headers = with_system_columns(landing(spark, base, "order_headers"), StageSpec())
    return clean_keys(keep_latest(clean_keys(headers, ["order_id"]), ["order_id"]), ["shop_code"])


WAITING_STATUSES = ["new", "paid"]


def order_backlog_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Per day and shop: the most orders that waited to be shipped at one minute, when, and the day's mean."""
    hist = loads.order_history(spark, base, Workspace(spark, "order_backlog_peaks"))
    waiting = hist.where(F.col("order_status").isin(WAITING_STATUSES)).select("order_id", spec.LOAD_TS, spec.VALID_TO)
    waiting = waiting.join(newest_headers(spark, base).select("order_id", "shop_code"), "order_id")
    minutes = (DATA_SPAN[1] - DATA_SPAN[0]).days * 1440
    at = F.timestamp_add("MINUTE", F.col("id"), ts_lit(DATA_SPAN[0]))
    # The first version counts from when it was loaded, not from the lowest time.
    counts = snapshots_ops.count_in_force(waiting, ["shop_code"], spark.range(minutes).select(at.alias("at")), "at",
                                          valid_from=spec.LOAD_TS)
    return counts.groupBy(F.to_date("at").alias("day"), "shop_code").agg(
        F.max("count").alias("peak_orders"), F.min_by("at", F.struct(-F.col("count"), F.col("at"))).alias("peak_at"),
        (F.sum("count") / F.lit(1440.0)).alias("average_orders"),
    )


def supplier_profit_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Lines, revenue and gross profit per order month, currency and supplier, at the purchase price in force when ordered."""
    ws = Workspace(spark, "supplier_profit_monthly")
    orders = newest_headers(spark, base).select("order_id", "order_datetime", "currency")
    lines = loads.add_product_hash(loads.line_stage(spark, base)).select("order_id", "hub_product", "quantity", "net_amount")
    articles = reading.satellite_timeline(loads.erp_satellite(spark, base, ws), "hub_product")
    costed = reading.as_of(lines.join(orders, "order_id"), articles, ["hub_product"], "order_datetime", spec.VALID_FROM,
                           {"supplier_code": "supplier_code", "purchase_price": "purchase_price"}, right_order=[spec.LOAD_TS])
    profit = F.col("net_amount") - F.col("quantity") * F.col("purchase_price")
    return costed.withColumn("_profit", profit).groupBy(
        F.date_format("order_datetime", "yyyy-MM").alias("month"), "currency",
        F.coalesce("supplier_code", F.lit("unknown")).alias("supplier_code"),
    ).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").cast(MONEY).alias("revenue"),
        F.sum("_profit").cast("decimal(38,4)").alias("profit"), F.count_if(F.col("_profit").isNull()).alias("uncosted_lines"),
    )


def stock_restatement_daily(spark: SparkSession, base: str) -> DataFrame:
    """Stock per snapshot and shop as it was known then, and as readings that arrived later show it to have been."""
    readings = loads.stock_rows(spark, base).withColumn("_known", F.greatest(spec.EVENT_TS, spec.LOAD_TS))
    newest = F.struct(spec.EVENT_TS, spec.LOAD_TS, "displayable_quantity")
    found = snapshots_ops.newest_at_snapshots(
        {"restated": (readings, spec.EVENT_TS, newest), "reported": (readings, "_known", newest)},
        ["hub_product", "shop_code"], landing(spark, base, "snapshot_times"), "snapshot_ts",
    )
    now, then = F.col("restated.displayable_quantity"), F.col("reported.displayable_quantity")
    return found.groupBy("snapshot_ts", "shop_code").agg(
        F.count(F.lit(1)).alias("products"), F.sum(then).alias("units_reported"), F.sum(now).alias("units_restated"),
        F.count_if(~now.eqNullSafe(then)).alias("changed_products"),
    )


def point_in_time_customer(spark: SparkSession, base: str) -> DataFrame:
    """Point-in-time table of the customer hub over the daily snapshots.

    Per customer hub key (CRM and order headers) and snapshot: the newest load
    time of the customer satellite at or before the snapshot, else null.
    """
    ws = Workspace(spark, "point_in_time_customer")
    crm = keyed_rows(spark, base, "customer_accounts")
    orders = keyed(landing(spark, base, "order_headers"), StageSpec(hash_keys={"hub_customer": ("customer_no",)}))
    hub = ws.write(vault_ops.load_hub(crm, None, "hub_customer", ["customer_no"], RUN_1).drop(spec.ACTION), "hub_1")
    hub = ws.write(vault_ops.load_hub(orders, hub, "hub_customer", ["customer_no"], RUN_2).drop(spec.ACTION), "hub_2")
    sat = loads.customer_satellite(spark, base, ws)
    snapshots = landing(spark, base, "snapshot_times")
    pit = snapshots_ops.point_in_time(hub, "hub_customer", snapshots, "snapshot_ts", {"customer_load_ts": sat})
    return ws.write(pit, "pit_customer")
