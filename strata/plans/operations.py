"""Running the order warehouse: nightly loads, the same warehouse as views, and taking faulty deliveries back."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.functions.keys import add_hash_key
from strata.functions.times import ts_lit
from strata.operators import history as hist_ops
from strata.operators import star as star_ops
from strata.operators import vault as vault_ops
from strata.operators.baskets import load_multi_active_satellite
from strata.operators.correction import correct_rows
from strata.operators.stage import StageSpec
from strata.plans import loads, shop
from strata.plans.shop import RUN_1, RUN_2, SPLIT, keyed, landing, stored
from strata.sources.io import virtual_layer
from strata.sources.workspace import Workspace

ORDER_KEY = StageSpec(hash_keys={"hub_order": ("order_id",)})
ORDER_PRODUCT = StageSpec(hash_keys={
    "hub_order": ("order_id",), "hub_product": ("shop_code", "sku"), "link_order_product": ("order_id", "shop_code", "sku"),
})
ORDER_CUSTOMER = StageSpec(hash_keys={"link_order_customer": ("order_id", "customer_no")})


# --- nightly runs --------------------------------------------------------------------------------


def nightly_loads(headers: DataFrame, lines: DataFrame, stages: dict[str, DataFrame], stored_tables: dict[str, DataFrame | None],
                  run_ts: _dt.datetime) -> dict[str, DataFrame]:
    """Next state of each table of the order warehouse, with an ``action`` column.

    `headers` and `lines` are the run's landing rows, `stages` its stages of
    dimensions and fact, `stored_tables` what the run before has left.
    """
    target = stored_tables.get
    return {
        "hub_order": vault_ops.load_hub_from_many([keyed(headers, ORDER_KEY), keyed(lines, ORDER_KEY)], target("hub_order"),
                                                  "hub_order", ["order_id"], run_ts),
        "link_order_product": vault_ops.load_link(keyed(lines, ORDER_PRODUCT), target("link_order_product"),
                                                  "link_order_product", ["hub_order", "hub_product"], run_ts),
        "link_order_customer": vault_ops.load_link(keyed(headers, ORDER_CUSTOMER), target("link_order_customer"),
                                                   "link_order_customer", ["order_id", "customer_no"], run_ts),
        "history_order": hist_ops.load_history(keyed(headers, shop.ORDER_HEADERS), target("history_order"), ["order_id"],
                                               list(shop.ORDER_PAYLOAD), run_ts),
        "dim_product": loads.load_product_dim(stages["dim_product"], target("dim_product"), run_ts),
        "dim_customer": loads.load_customer_dim(stages["dim_customer"], target("dim_customer"), run_ts),
        "fact_order_lines": star_ops.upsert_fact(stages["fact_order_lines"], target("fact_order_lines"), ["order_id", "line_no"],
                                                 loads.LINE_FACT_COLUMNS, run_ts),
    }


def order_warehouse_nightly_runs(spark: SparkSession, base: str) -> DataFrame:
    """Rows that two nightly runs insert, update and leave in each of seven tables, counted while they are written."""
    ws = Workspace(spark, "order_warehouse_nightly_runs")
    tables: dict[str, DataFrame | None] = {"dim_product": loads.empty_product_dim(spark), "dim_customer": loads.empty_customer_dim(spark)}
    report, closed = [], 0
    for run_no, (bounds, run_ts) in enumerate((({"upper": SPLIT}, RUN_1), ({"lower": SPLIT}, RUN_2)), start=1):
        in_run = F.col(spec.SRC_LOAD) < ts_lit(SPLIT) if run_no == 1 else F.col(spec.SRC_LOAD) >= ts_lit(SPLIT)
        headers, lines = (landing(spark, base, t).where(in_run) for t in ("order_headers", "order_lines"))
        stages = {
            "dim_product": loads.product_dim_stage(spark, base, **bounds),
            "dim_customer": loads.customer_dim_stage(spark, base, **bounds),
            "fact_order_lines": loads.line_stage(spark, base, **bounds),
        }
        for name, state in nightly_loads(headers, lines, stages, tables, run_ts).items():
            action, seen = F.col(spec.ACTION), Observation(f"{name}_{run_no}")
            ended = ~F.col(spec.IS_CURRENT) if name == "history_order" else F.lit(False)
            counted = state.observe(
                seen, F.count_if(action == spec.INSERT).alias("inserted"), F.count_if(action.isin(spec.UPDATE, spec.EXPIRE)).alias("updated"),
                F.count(F.lit(1)).alias("rows"), F.count_if(ended).alias("ended"),
            )
            tables[name] = ws.write(stored(counted), f"{name}_{run_no}")
            found = seen.get
            # Closed versions are never written again; they stay in the table of the run that closed them.
            total = found["rows"] + (closed if name == "history_order" else 0)
            report.append((run_no, name, found["inserted"], found["updated"], total))
            if name == "history_order":
                tables[name] = tables[name].where(spec.IS_CURRENT)
                closed += found["ended"]
    return spark.createDataFrame(report, "run_no int, table_name string, inserted bigint, updated bigint, total_rows bigint")


# --- the warehouse as views ----------------------------------------------------------------------


def virtual_order_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Stage, hub, link, dimension and fact of the order warehouse as views over the landing tables; nothing is stored.

    A view has no counter, so the dimension is keyed by the hash of its business key.
    """
    headers, lines = landing(spark, base, "order_headers"), landing(spark, base, "order_lines")
    order_rows = [keyed(headers, ORDER_KEY), keyed(lines, ORDER_KEY)]
    fact = star_ops.upsert_fact(loads.line_stage(spark, base), None, ["order_id", "line_no"], [*loads.LINE_FACT_COLUMNS, spec.LOAD_TS], RUN_2)
    views = {
        "stage": ("hub_order", lambda: keyed(headers, shop.ORDER_HEADERS).dropDuplicates(["order_id", spec.LOAD_TS])),
        "hub": ("hub_order", lambda: vault_ops.load_hub_from_many(order_rows, None, "hub_order", ["order_id"], RUN_2)),
        "link": ("link_order_product", lambda: vault_ops.load_link(keyed(lines, ORDER_PRODUCT), None, "link_order_product",
                                                                   ["hub_order", "hub_product"], RUN_2)),
        "dimension": ("hub_product", lambda: loads.product_dim_stage(spark, base)),
        "fact": ("fact_line", lambda: add_hash_key(fact, "fact_line", ["order_id", "line_no"])),
    }
    out = None
    for name, (row_key, loader) in views.items():
        view = virtual_layer(loader, f"order_warehouse_{name}")
        change = F.col(spec.CHANGE_HASH) if spec.CHANGE_HASH in view.columns else F.lit(None).cast("string")
        rows = view.select(F.lit(name).alias("view_name"), F.col(row_key).alias("row_key"), spec.LOAD_TS, change.alias(spec.CHANGE_HASH))
        out = rows if out is None else out.unionByName(rows)
    return out


# --- taking deliveries back ----------------------------------------------------------------------

#: Day whose order deliveries are taken back.
FAULTY_DAY = _dt.date(2026, 4, 10)


def order_tables(headers: DataFrame, lines: DataFrame, run_ts: _dt.datetime) -> dict[str, DataFrame]:
    """Hub, history and line fact as loading these landing rows into empty tables gives them."""
    fact = loads.staged_lines(lines)
    return {
        "hub_order": vault_ops.load_hub_from_many([keyed(headers, ORDER_KEY), keyed(lines, ORDER_KEY)], None, "hub_order", ["order_id"], run_ts),
        "history_order": hist_ops.load_history(keyed(headers, shop.ORDER_HEADERS), None, ["order_id"], list(shop.ORDER_PAYLOAD), run_ts),
        "fact_order_lines": star_ops.upsert_fact(fact, None, ["order_id", "line_no"], [*loads.LINE_FACT_COLUMNS, spec.LOAD_TS], run_ts),
    }


def retract_order_day(spark: SparkSession, base: str) -> DataFrame:
    """Rows of hub, history and fact that change when one day's order deliveries are taken back.

    Only orders with a row of that day are rebuilt, from their remaining rows.
    """
    ws = Workspace(spark, "retract_order_day")
    headers, lines = landing(spark, base, "order_headers"), landing(spark, base, "order_lines")
    before = {name: ws.write(stored(state), name) for name, state in order_tables(headers, lines, RUN_1).items()}
    faulty = F.to_date(spec.SRC_LOAD) == F.lit(FAULTY_DAY)
    touched = ws.write(headers.where(faulty).select("order_id").union(lines.where(faulty).select("order_id")).distinct(), "touched_orders")
    left = [rows.where(~faulty).join(touched, "order_id", "left_semi") for rows in (headers, lines)]
    keys = {"hub_order": ["order_id"], "history_order": ["order_id", spec.VERSION], "fact_order_lines": ["order_id", "line_no"]}
    out = None
    for name, rebuilt in order_tables(*left, RUN_2).items():
        unseen = {spec.CREATED_AT, spec.UPDATED_AT, *keys[name]}
        if name == "fact_order_lines":  # the newest row of a line may be another one with equal values
            unseen |= {spec.LOAD_TS, "shop_code", spec.CHANGE_HASH}
        compared = [c for c in before[name].columns if c not in unseen]
        corrected = correct_rows(before[name], stored(rebuilt), touched, keys[name], compared, RUN_2)
        corrected = ws.write(corrected, f"{name}_corrected", partition_by=[spec.ACTION])
        row_key = F.concat_ws(spec.SEP, *[F.col(k).cast("string") for k in keys[name]])
        gone = F.col(spec.ACTION) == spec.DELETE
        rows = corrected.where(F.col(spec.ACTION) != spec.KEEP).select(
            F.lit(name).alias("table_name"), row_key.alias("row_key"), spec.ACTION, F.when(~gone, F.col(spec.LOAD_TS)).alias(spec.LOAD_TS)
        )
        out = rows if out is None else out.unionByName(rows)
    return out


# --- baskets -------------------------------------------------------------------------------------


def sat_order_basket_load(spark: SparkSession, base: str) -> DataFrame:
    """Every basket that an order has had: all its lines are stored again when one of them changes."""
    ws = Workspace(spark, "sat_order_basket_load")
    rows = keyed(landing(spark, base, "order_lines"), ORDER_PRODUCT)
    payload = ["sku", "quantity", "unit_price", "discount_amount"]
    early = rows.where(F.col(spec.SRC_LOAD) < ts_lit(SPLIT))
    sat = ws.write(load_multi_active_satellite(early, None, "hub_order", "line_no", payload), "sat_order_basket")
    late = rows.where(F.col(spec.SRC_LOAD) >= ts_lit(SPLIT))
    return ws.append(load_multi_active_satellite(late, sat, "hub_order", "line_no", payload), "sat_order_basket")
