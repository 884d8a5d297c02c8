"""Type 2 history jobs of the shop warehouse: orders and customers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import spec
from strata.functions.times import interval_text, ts_lit
from strata.operators import history as hist_ops
from strata.operators.ranking import number_rows
from strata.plans import loads, shop
from strata.plans.shop import RUN_1, RUN_2, SPLIT, before
from strata.sources.workspace import Workspace

# Instant at which the customer history is read by the as-of report.
CUSTOMER_AS_OF = _dt.datetime(2026, 4, 15, 12)


def _history_columns(hist: DataFrame, key: str, payload) -> DataFrame:
    return hist.select(
        key, spec.VERSION, interval_text(spec.VALID_FROM).alias(spec.VALID_FROM),
        interval_text(spec.VALID_TO).alias(spec.VALID_TO), spec.IS_CURRENT, spec.LOAD_TS, *payload, spec.CHANGE_HASH,
    )


def history_order_headers_load(spark: SparkSession, base: str) -> DataFrame:
    """Order history in two loads: rows before the split, then all rows."""
    hist = loads.order_history(spark, base, Workspace(spark, "history_order_headers_load"))
    return _history_columns(hist, "order_id", list(shop.ORDER_PAYLOAD))


def history_incremental_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Order history after two loads and a repeat of the second: the repeat changes nothing."""
    runs = ((SPLIT, RUN_1), (None, RUN_2), (None, RUN_2))
    hist = loads.order_history(spark, base, Workspace(spark, "history_incremental_rerun"), runs=runs)
    return _history_columns(hist, "order_id", ["order_status"])


def history_customer_accounts_load(spark: SparkSession, base: str) -> DataFrame:
    """Customer history on cleaned customer numbers, first versions starting at the configured date."""
    hist = loads.customer_history(spark, base, Workspace(spark, "history_customer_accounts_load"))
    return _history_columns(hist, "customer_no", list(shop.CUSTOMER_PAYLOAD))


def pending_history_batches(spark: SparkSession, base: str) -> DataFrame:
    """Load times still pending for the order history after its first load."""
    ws = Workspace(spark, "pending_history_batches")
    hist = loads.order_history(spark, base, ws, runs=((SPLIT, RUN_1),))
    return hist_ops.pending_batches(loads.order_header_rows(spark, base), hist)


def history_change_flags(spark: SparkSession, base: str) -> DataFrame:
    """Per order header change: did its payload hash and its load time change."""
    rows = hist_ops.history_rows(loads.order_header_rows(spark, base), ["order_id"])
    flags = hist_ops.change_flags(rows, ["order_id"])
    return flags.select("order_id", spec.LOAD_TS, spec.CHANGE_HASH, "hash_changed", "time_changed")


def history_order_current(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every order."""
    hist = loads.order_history(spark, base, Workspace(spark, "history_order_current"))
    cur = hist_ops.history_current(hist)
    return cur.select("order_id", spec.VERSION, interval_text(spec.VALID_FROM).alias(spec.VALID_FROM), "order_status",
                      "customer_no", "total_price")


def history_expired_in_load2(spark: SparkSession, base: str) -> DataFrame:
    """Versions current after load 1 that load 2 closes, with their end and audit stamp."""
    ws = Workspace(spark, "history_expired_in_load2")
    rows = loads.order_header_rows(spark, base)
    first = ws.write(
        hist_ops.load_history(before(rows, SPLIT, spec.SRC_LOAD), None, ["order_id"], list(shop.ORDER_PAYLOAD), RUN_1)
        .drop(spec.ACTION),
        "order_history_1",
    )
    second = ws.write(hist_ops.load_history(rows, first, ["order_id"], list(shop.ORDER_PAYLOAD), RUN_2), "order_history_2")
    expired = second.where(F.col(spec.ACTION) == spec.EXPIRE)
    return expired.select("order_id", spec.VERSION, interval_text(spec.VALID_TO).alias(spec.VALID_TO), spec.UPDATED_AT)


def customer_history_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Customer attributes as the CRM history knew them at a given instant."""
    hist = loads.customer_history(spark, base, Workspace(spark, "customer_history_as_of"))
    t = ts_lit(CUSTOMER_AS_OF)
    return hist.where((F.col(spec.VALID_FROM) <= t) & (t <= F.col(spec.VALID_TO))).select(
        "customer_no", spec.VERSION, "city", "segment", "email"
    )


def customer_version_dimension(spark: SparkSession, base: str, ws: Workspace) -> DataFrame:
    """The customer history with ``customer_version_key`` numbered by (customer_no, version)."""
    hist = loads.customer_history(spark, base, ws)
    return number_rows(hist, ["customer_no", spec.VERSION], "customer_version_key")


def dim_customer_type2_view(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 customer dimension: one surrogate per customer history version.

    ``customer_version_key`` numbers the versions by (customer_no, version), so
    facts can join the customer as it stood at the order time.
    """
    keyed = customer_version_dimension(spark, base, Workspace(spark, "dim_customer_type2_view"))
    return keyed.select(
        "customer_version_key", "customer_no", spec.VERSION, interval_text(spec.VALID_FROM).alias(spec.VALID_FROM),
        interval_text(spec.VALID_TO).alias(spec.VALID_TO), spec.IS_CURRENT, "city", "segment", "email",
    )
