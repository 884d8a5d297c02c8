"""Key cleaning and hash vectors."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import add_change_hash, add_hash_key, clean_keys, hash_of, sequence_load_time


def md5_utf16(text: str) -> str:
    return hashlib.md5(text.encode("utf-16-le")).hexdigest()


KEY_SCHEMA = "shop_code string, sid bigint, request_id bigint"


def test_key_hash_vectors(spark):
    rows = [(" de ", 42, 7), (None, None, None), ("   ", None, None)]
    df = spark.createDataFrame(rows, KEY_SCHEMA)
    got = [r[0] for r in df.select(hash_of(df, ["shop_code", "sid", "request_id"])).collect()]
    assert got == [
        "53cc65b42c5882743d821b800e01e7dc",
        "aee7e8e431a26e660938edef22474863",
        "aee7e8e431a26e660938edef22474863",
    ]
    assert got[0] == md5_utf16("DE||42||7")


def test_unicode_key_hash(spark):
    df = spark.createDataFrame([("München",), ("de",)], "city string")
    got = df.select(hash_of(df, ["city"])).collect()
    assert got[0][0] == "197d1bc6df651a724c98724790177268"


def test_two_text_keys(spark):
    df = spark.createDataFrame([("de", "sku-1"), ("DE ", " SKU-1")], "shop_code string, sku string")
    got = {r[0] for r in add_hash_key(df, "h", ["shop_code", "sku"]).select("h").collect()}
    assert got == {"71691214e75567427c3a64e7aac3ed49"}


def test_change_hash_vectors(spark):
    schema = "referrer string, search_engine string, times int, url string"
    df = spark.createDataFrame([(None, "google", 3, "/a"), (None, None, None, None)], schema)
    got = [r[0] for r in add_change_hash(df, ["url", "times", "search_engine", "referrer"]).select("change_hash").collect()]
    assert got == ["016c9b8fb0f7f3ec5b342ecc3c4e1447", "2faadde436fa5f7eb094c5c8aa0cc258"]


def test_change_hash_text_forms(spark):
    schema = T.StructType([
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("flag", T.BooleanType()),
        T.StructField("day", T.DateType()),
        T.StructField("at", T.TimestampNTZType()),
    ])
    df = spark.sql(
        "select cast(12.5 as decimal(18,2)) price, true flag, date'2026-03-02' day, "
        "timestamp_ntz'2026-03-02 01:02:03.000004' at"
    ).select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    got = add_change_hash(df, ["price", "flag", "day", "at"]).select("change_hash").first()[0]
    assert got == md5_utf16("2026-03-02 01:02:03.0000040||2026-03-02||1||12.50")


def test_change_hash_keeps_case_and_blanks(spark):
    df = spark.createDataFrame([("a@x.org",), ("A@x.org ",)], "email string")
    got = [r[0] for r in add_change_hash(df, ["email"]).select("change_hash").collect()]
    assert got[0] != got[1]


def test_floats_need_a_decimal_cast(spark):
    df = spark.createDataFrame([(1.5,)], "value double")
    with pytest.raises(TypeError):
        add_change_hash(df, ["value"])


def test_clean_keys(spark):
    df = spark.createDataFrame([(" at  ", None), ("", 5), (None, 0)], "shop_code string, sid bigint")
    got = clean_keys(df, ["shop_code", "sid"]).collect()
    assert [tuple(r) for r in got] == [("AT", -1), ("-1", 5), ("-1", 0)]


def test_sequenced_load_time(spark):
    df = spark.sql("select timestamp_ntz'2026-03-02 03:00:00' dss_load_datetime, 7 dss_sequence_no")
    got = sequence_load_time(df).select("load_ts").first()[0]
    assert got.microsecond == 7 and got.hour == 3
