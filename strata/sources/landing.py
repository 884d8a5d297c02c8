"""Declared schemas of the shop's landing tables.

Landing tables are read with these schemas rather than with inferred ones, so a
delivery with a changed column type fails at the scan instead of deep inside a
load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_M2 = T.DecimalType(18, 2)
_M4 = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_SYSTEM = (("dss_load_datetime", _TS), ("dss_sequence_no", _I), ("dss_record_source", _S))

LANDING_SCHEMAS: dict[str, T.StructType] = {
    "web_requests": _schema(
        ("shop_code", _S), ("sid", _L), ("request_id", _L), ("times", _I), ("referrer", _S),
        ("url", _S), ("search_engine", _S), ("user_agent", _S), *_SYSTEM,
    ),
    "request_arrivals": _schema(("stored_at", _TS), *_SYSTEM),
    "product_feed": _schema(
        ("shop_code", _S), ("sku", _S), ("product_name", _S), ("brand", _S), ("category_path", _S),
        ("price", _M2), ("currency", _S), ("is_listed", _B), ("is_full", _B), *_SYSTEM,
    ),
    "erp_articles": _schema(
        ("shop_code", _S), ("sku", _S), ("article_name", _S), ("supplier_code", _S),
        ("purchase_price", _M4), ("weight_grams", _I), ("is_blocked", _B), *_SYSTEM,
    ),
    "stock_levels": _schema(
        ("shop_code", _S), ("sku", _S), ("warehouse_code", _S), ("displayable_quantity", _I),
        ("dss_event_datetime", _TS), *_SYSTEM,
    ),
    "order_headers": _schema(
        ("order_id", _L), ("shop_code", _S), ("customer_no", _S), ("sid", _L), ("request_id", _L),
        ("order_status", _S), ("payment_method", _S), ("total_price", _M2), ("currency", _S),
        ("order_datetime", _TS), *_SYSTEM,
    ),
    "order_lines": _schema(
        ("order_id", _L), ("line_no", _I), ("shop_code", _S), ("sku", _S), ("quantity", _I),
        ("unit_price", _M2), ("discount_amount", _M2), *_SYSTEM,
    ),
    "customer_accounts": _schema(
        ("customer_no", _S), ("shop_code", _S), ("email", _S), ("first_name", _S), ("last_name", _S),
        ("postal_code", _S), ("city", _S), ("country_code", _S), ("segment", _S),
        ("newsletter_opt_in", _B), ("birth_date", _D), *_SYSTEM,
    ),
    "shops": _schema(
        ("shop_id", _I), ("shop_code", _S), ("shop_name", _S), ("country_code", _S), ("currency", _S),
        ("time_zone", _S), ("opened_on", _D), ("dss_load_datetime", _TS), ("dss_record_source", _S),
    ),
    "snapshot_times": _schema(("snapshot_ts", _TS), ("snapshot_label", _S), ("is_month_end", _B)),
    "events": _schema(
        ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", T.DoubleType()),
        ("props", _S),
    ),
}


def landing_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read landing table `table` below `base_dir` with its declared schema."""
    return spark.read.schema(LANDING_SCHEMAS[table]).parquet(landing_path(base_dir, table))
