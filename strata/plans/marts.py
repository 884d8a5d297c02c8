"""Marts, facts and timelines that combine the warehouse's layers: customers, orders, sessions, prices and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import spec
from strata.functions.keys import add_hash_key, clean_keys
from strata.functions.times import interval_text, sequence_load_time, ts_lit
from strata.operators import history as hist_ops
from strata.operators import reading
from strata.operators import snapshots as snapshots_ops
from strata.operators import star as star_ops
from strata.operators.stage import Lookup, StageSource, StageSpec, keep_latest, load_joined_stage, lookup_keys, with_system_columns
from strata.plans import loads, star, vault
from strata.plans.shop import RUN_1, RUN_2, SPLIT, keyed_rows, landing, stored
from strata.sources.workspace import Workspace

ORDER_STATUSES = ["new", "paid", "shipped", "delivered", "returned", "cancelled"]


def store_corrected(ws: Workspace, name: str, stage: DataFrame, fact: DataFrame | None, keys: list[str], run_ts,
                    ignore: tuple[str, ...] = ()) -> DataFrame:
    """Store a fact after a run: rows of which any column differs are overwritten, all others stay as they are.

    The columns, but for those to `ignore`, are compared as one struct, so a
    value that becomes null counts as a difference and two nulls do not.
    """
    columns = [c for c in stage.columns if c not in keys]
    state = F.struct(*[c for c in columns if c not in ignore])
    before = None if fact is None else fact.withColumn("_state", state)
    after = star_ops.upsert_fact(stage.withColumn("_state", state), before, keys, columns, run_ts, hash_col="_state")
    return ws.write(stored(after).drop("_state"), name)


def fact_order_lifecycle_load(spark: SparkSession, base: str) -> DataFrame:
    """One row per order with the time it first reached each status, filled in by two runs."""
    ws = Workspace(spark, "fact_order_lifecycle_load")
    fact = None
    for i, (upper, run_ts) in enumerate(((SPLIT, RUN_1), (None, RUN_2))):
        versions = loads.order_history(spark, base, ws, runs=((upper, run_ts),))
        reached = {f"{s}_at": F.min(F.when(F.col("order_status") == s, F.col(spec.LOAD_TS))) for s in ORDER_STATUSES}
        stage = versions.groupBy("order_id").agg(
            F.max(F.when(F.col(spec.IS_CURRENT), F.col("order_status"))).alias("order_status"),
            *[c.alias(name) for name, c in reached.items()],
        )
        fact = store_corrected(ws, f"fact_order_lifecycle_{i}", stage, fact, ["order_id"], run_ts)
    hours = F.timestamp_diff("MICROSECOND", F.col("new_at"), F.col("delivered_at")) / F.lit(3_600_000_000.0)
    return fact.select("order_id", "order_status", *[f"{s}_at" for s in ORDER_STATUSES],
                       hours.alias("hours_to_delivery"), spec.CREATED_AT, spec.UPDATED_AT)


def order_basket_stage(headers: DataFrame, lines: DataFrame, mark) -> DataFrame:
    """One row per order that changed since the mark, from its newest header and the newest row of each line."""
    amount = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    sources = [
        StageSource(headers.select("order_id", spec.LOAD_TS, spec.SEQ_NO, "order_status", "customer_no", "shop_code"), ("order_id",)),
        StageSource(lines.select("order_id", "line_no", spec.LOAD_TS, spec.SEQ_NO, "quantity", amount.alias("amount")), ("order_id", "line_no")),
    ]
    of_header = {c: F.first(c) for c in ("order_status", "customer_no", "shop_code")}
    return load_joined_stage(sources, ["order_id"], {
        **of_header, "line_count": F.count("line_no"), "units": F.coalesce(F.sum("quantity"), F.lit(0)).cast("long"),
        "net_amount": F.sum("amount").cast("decimal(28,2)"),
    }, mark)


def fact_order_baskets_load(spark: SparkSession, base: str) -> DataFrame:
    """Order fact with what each order's lines add up to; the second run stages changed orders only."""
    ws = Workspace(spark, "fact_order_baskets_load")
    customers = ws.write(loads.customer_dimension(spark, base, ws).select("customer_no", "customer_key"), "customers")
    shops = ws.write(clean_keys(star.dim_shop_load(spark, base), ["shop_code"]).select("shop_code", "shop_key"), "shops")
    headers, lines = (
        clean_keys(with_system_columns(landing(spark, base, t), StageSpec()), keys)
        for t, keys in (("order_headers", ["order_id", "customer_no", "shop_code"]), ("order_lines", ["order_id", "line_no"]))
    )
    fact = None
    for i, (upper, run_ts) in enumerate(((SPLIT, RUN_1), (None, RUN_2))):
        landed = [rows if upper is None else rows.where(F.col(spec.SRC_LOAD) < ts_lit(upper)) for rows in (headers, lines)]
        stage = lookup_keys(order_basket_stage(*landed, fact), [
            Lookup(customers, {"customer_no": "customer_no"}, "customer_key", "customer_key"),
            Lookup(shops, {"shop_code": "shop_code"}, "shop_key", "shop_key"),
        ]).drop("customer_no", "shop_code").withColumn("shop_key", F.col("shop_key").cast("int"))
        stage = ws.write(stage, f"stage_order_baskets_{i}")
        fact = store_corrected(ws, f"fact_order_baskets_{i}", stage, fact, ["order_id"], run_ts, ignore=(spec.LOAD_TS,))
    return fact.select("order_id", "customer_key", "shop_key", "order_status", "line_count", "units", "net_amount",
                       spec.LOAD_TS, spec.CREATED_AT, spec.UPDATED_AT)


def product_margin_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Sales price, purchase price and margin of each product over load time, from two satellites."""
    ws = Workspace(spark, "product_margin_timeline")
    prices = reading.satellite_timeline(loads.product_satellite(spark, base, ws), "hub_product")
    costs = reading.satellite_timeline(loads.erp_satellite(spark, base, ws), "hub_product")
    both = reading.combine_timelines([(prices, ["price"]), (costs, ["purchase_price"])], "hub_product")
    return both.select(
        "hub_product", interval_text(spec.VALID_FROM).alias(spec.VALID_FROM), interval_text(spec.VALID_TO).alias(spec.VALID_TO),
        "price", "purchase_price", (F.col("price") - F.col("purchase_price")).cast("decimal(21,4)").alias("margin"),
    )


def article_dimension(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    """ERP articles as they are now, with an unknown member whose supplier is `unknown` and which isn't blocked."""
    attributes = ["supplier_code", "is_blocked", "purchase_price"]
    articles = keep_latest(keyed_rows(spark, base, "erp_articles"), ["hub_product"])
    empty = spark.createDataFrame(
        [], "article_key long, hub_product string, supplier_code string, is_blocked boolean, purchase_price decimal(18,4), "
            "load_ts timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"
    )
    empty = star_ops.declare(empty, {"supplier_code": "unknown", "is_blocked": False})
    loaded = star_ops.load_dimension(articles, empty, ["hub_product"], "article_key", attributes, RUN_2, hash_col=None)
    return ws.write(stored(loaded), "dim_article")


def stock_value_by_supplier_daily(spark: SparkSession, base: str) -> DataFrame:
    """Products, units and stock value per supplier at each snapshot, from what was counted by then."""
    ws = Workspace(spark, "stock_value_by_supplier_daily")
    articles = article_dimension(spark, base, ws)
    held = vault.stock_timeline(loads.stock_satellite(spark, base, ws))
    held = lookup_keys(held, [Lookup(articles, {"hub_product": "hub_product"}, "article_key", "article_key")])
    held = held.join(articles.select("article_key", "supplier_code", "is_blocked", "purchase_price"), "article_key")
    held = held.withColumn("value", F.col("displayable_quantity") * F.col("purchase_price")).withColumns({
        "has_units": F.col("displayable_quantity").isNotNull().cast("int"), "has_value": F.col("value").isNotNull().cast("int"),
    })
    found = snapshots_ops.count_in_force(
        held, ["supplier_code", "is_blocked"], landing(spark, base, "snapshot_times"), "snapshot_ts",
        measures={"units": "displayable_quantity", "stock_value": "value", "has_units": "has_units", "has_value": "has_value"},
    )
    return found.select(
        "snapshot_ts", "supplier_code", "is_blocked", F.col("count").alias("products"),
        F.when(F.col("has_units") > 0, F.col("units")).cast("long").alias("units"),
        F.when(F.col("has_value") > 0, F.col("stock_value")).cast("decimal(38,4)").alias("stock_value"),
    )


def web_session_stage(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per session with its requests, hits, entry page and orders.

    Every step combines rows before they are shuffled, so a session that holds
    a large part of all requests does not gather in one task.
    """
    session = ["shop_code", "sid"]
    known = F.col("sid") != spec.NULL_KEY_INT
    rows = clean_keys(with_system_columns(requests, StageSpec()), [*session, "request_id"]).where(known)
    newest = rows.groupBy(*session, "request_id").agg(F.max(F.struct(spec.LOAD_TS, "times", "url")).alias("last"))
    entry = F.when(F.col("request_id") != spec.NULL_KEY_INT, F.struct("request_id", "last.url"))
    sessions = newest.groupBy(*session).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("last.times").alias("hits"), F.min(entry)["url"].alias("entry_url")
    )
    orders = clean_keys(headers, session).where(known).groupBy(*session).agg(F.count_distinct("order_id").alias("orders"))
    return sessions.join(orders, session, "left").select(
        "shop_code", F.col("sid").alias("session_id"), "requests", "hits", "entry_url",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
    )


def fact_web_sessions_load(spark: SparkSession, base: str) -> DataFrame:
    """Session fact after two runs; the second corrects sessions that later rows changed."""
    ws = Workspace(spark, "fact_web_sessions_load")
    requests, headers = landing(spark, base, "web_requests"), landing(spark, base, "order_headers")
    early = F.col(spec.SRC_LOAD) < ts_lit(SPLIT)
    keys = ["shop_code", "session_id"]
    fact = store_corrected(ws, "fact_sessions_0", web_session_stage(requests.where(early), headers.where(early)), None, keys, RUN_1)
    fact = store_corrected(ws, "fact_sessions_1", web_session_stage(requests, headers), fact, keys, RUN_2)
    return fact.select(*keys, "requests", "hits", "entry_url", "orders", spec.CREATED_AT, spec.UPDATED_AT)


def customer_value_mart(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's current city and segment with orders, their value and the sessions behind them."""
    ws = Workspace(spark, "customer_value_mart")
    latest = loads.customer_satellite(spark, base, ws).groupBy("hub_customer").agg(
        F.max(F.struct(spec.LOAD_TS, "city", "segment")).alias("now")
    )
    prices = hist_ops.history_current(loads.order_history(spark, base, ws)).select("order_id", "total_price")
    times = clean_keys(landing(spark, base, "order_headers"), ["order_id"]).groupBy("order_id").agg(
        F.min("order_datetime").alias("first"), F.max("order_datetime").alias("last")
    )
    links = ws.write(vault.link_order_customer_load(spark, base).select("order_id", "customer_no"), "links")
    value = links.join(times, "order_id").join(prices, "order_id", "left").groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").cast("decimal(28,2)").alias("order_value"),
        F.min("first").alias("first_order_at"), F.max("last").alias("last_order_at"),
    )
    visits = vault.order_session_rows(spark, base).where(F.coalesce("sid", F.lit(spec.NULL_KEY_INT)) != spec.NULL_KEY_INT)
    visits = clean_keys(visits, ["order_id"]).select("order_id", "hub_session").distinct()
    sessions = links.join(visits, "order_id").groupBy("customer_no").agg(F.count_distinct("hub_session").alias("web_sessions"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (
        vault.hub_customer_load(spark, base).join(latest, "hub_customer", "left")
        .join(value, "customer_no", "left").join(sessions, "customer_no", "left")
        .select("hub_customer", "customer_no", "now.city", "now.segment", count("orders"), "order_value",
                "first_order_at", "last_order_at", count("web_sessions"))
    )


REQUEST_KEYS = ["shop_code", "sid", "request_id"]


def stored_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every web request row, repeats once, with the time at which it was stored.

    Both tables are dealt out by row, once: repeats meet there, and so do the
    two sides of the join.
    """
    row = [spec.SRC_LOAD, spec.SRC_SEQ]
    arrivals = landing(spark, base, "request_arrivals").select(*row, "stored_at").repartition(*row).distinct()
    requests = landing(spark, base, "web_requests").select(*row, *REQUEST_KEYS).repartition(*row)
    return clean_keys(requests, REQUEST_KEYS).distinct().join(arrivals, row)


def late_request_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Per day: requests stored, those stored after newer ones, and how many of these the satellite holds."""
    ws = Workspace(spark, "late_request_rows_report")
    row, keys = [spec.SRC_LOAD, spec.SRC_SEQ], REQUEST_KEYS
    matched = ws.write(stored_requests(spark, base), "matched")
    # One row per delivery: ordered by time, however many rows the deliveries hold.
    earlier = Window.orderBy("stored_at").rowsBetween(Window.unboundedPreceding, -1)
    newest = matched.groupBy("stored_at").agg(F.max(spec.SRC_LOAD).alias("_load")).select(
        "stored_at", F.max("_load").over(earlier).alias("_newest")
    )
    marked = matched.join(newest, "stored_at").select(
        F.to_date("stored_at").alias("day"), *row, *keys,
        F.coalesce(F.col("_newest") > F.col(spec.SRC_LOAD), F.lit(False)).alias("late"),
    )
    late = add_hash_key(sequence_load_time(marked.where("late")), "hub_request", keys).select("day", "hub_request", spec.LOAD_TS)
    # Hashes are compared as bytes, half as long as their text.
    place = [F.unhex("hub_request").alias("_hash"), spec.LOAD_TS]
    held = late.select("day", *place).join(loads.request_satellite(spark, base, ws).select(*place), ["_hash", spec.LOAD_TS], "left_semi")
    held = held.groupBy("day").agg(F.count(F.lit(1)).alias("satellite_rows"))
    days = marked.groupBy("day").agg(F.count(F.lit(1)).alias("stored_rows"), F.count_if("late").alias("late_rows"))
    return days.join(held, "day", "left").select(
        "day", "stored_rows", "late_rows", F.coalesce("satellite_rows", F.lit(0)).cast("long").alias("satellite_rows")
    )
