"""Secrets in texts, also in parts that prove themselves only together.

Three kinds need no proof: values assigned to a secret's name, cloud access
identifiers and long hexadecimal keys. Other parts of a credential are weak on
their own: account names, endpoints, long mixed tokens. They are linked by an
interval join: a weak part is reported only if a secret and the account or
endpoint it may belong to lie within the same scope, a stretch of text around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import by_place, count_kind, find_spans, listed, with_added
from strata.sources.workspace import Workspace

KINDS = ("assign", "access", "hex", "account", "endpoint", "key")
#: What a part says of a credential.
ROLES = {"assign": "secret", "access": "account", "hex": "secret", "account": "account", "endpoint": "endpoint", "key": "secret"}
#: Characters between parts that may belong together.
SCOPE = 400

_ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCOUNT = r"""(?i:(user|username|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+/_.-]+)"""
_ENDPOINT = r"[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D\"'<>]+"
_KEY = r"[A-Za-z0-9+/_-]{24,}={0,2}"


def strong_spans(text: Column) -> Column:
    """The kinds that stand alone, by start."""
    assign = F.filter(find_spans(text, "assign", _ASSIGN, 2), lambda s: F.length(s["value"]) >= 6)
    access = find_spans(text, "access", r"AKIA[A-Z0-9]{16,}", only_if=text.contains("AKIA"))
    return by_place(F.concat(assign, access, find_spans(text, "hex", r"[0-9a-f]{24,}")), KINDS)


def weak_spans(text: Column) -> Column:
    """Parts that need others beside them. Long tokens must mix capitals, small letters and digits."""
    mixed = lambda s: s["text"].rlike("[A-Z]") & s["text"].rlike("[a-z]") & s["text"].rlike("[0-9]")
    return F.concat(
        find_spans(text, "account", _ACCOUNT, 2), find_spans(text, "endpoint", _ENDPOINT, only_if=text.contains("://")),
        F.filter(find_spans(text, "key", _KEY), mixed),
    )


def link_parts(rows: DataFrame) -> DataFrame:
    """Weak spans (`row_key`, `span`) with a part of another role in scope, outside all base spans.

    Both sides meet by row and stretch of `SCOPE` characters, a part also in
    the stretches beside its own, so a text full of parts joins only near ones.
    A linked part must have a strong part or two other roles beside it, or make
    a pair of a secret with an account or endpoint; a token inside an address or
    a name is no pair with it.
    """
    roles = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    weak = rows.select("row_key", "base", F.explode("weak").alias("span")).where(
        ~F.exists("base", lambda b: (b["start"] < F.col("span.end")) & (b["end"] > F.col("span.start")))
    )
    weak = weak.select("row_key", "span", F.floor(F.col("span.start") / SCOPE).alias("stretch")).distinct()
    parts = rows.select("row_key", F.explode(F.concat("base", "weak")).alias("part")).select(
        "row_key", F.col("part.start").alias("start"), F.col("part.end").alias("end"), roles[F.col("part.kind")].alias("role"),
        F.col("part.kind").isin("assign", "access", "hex").alias("strong"),
    ).distinct()
    near = parts.withColumn(
        "stretch", F.explode(F.array(*[F.floor(F.col("start") / SCOPE) + k for k in (-1, 0, 1)]))
    )
    linked = weak.join(near, ["row_key", "stretch"]).where(
        (F.abs(F.col("start") - F.col("span.start")) <= SCOPE) & (F.col("role") != roles[F.col("span.kind")])
    )
    apart = (F.col("end") <= F.col("span.start")) | (F.col("start") >= F.col("span.end"))
    pair = apart & ((F.col("role") == "secret") | (roles[F.col("span.kind")] == "secret"))
    found = linked.groupBy("row_key", "span").agg(F.max(F.col("strong") | pair).alias("enough"), F.count_distinct("role").alias("roles"))
    return found.where(F.col("enough") | (F.col("roles") > 1)).select("row_key", "span")


def find_secrets(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, `base` (spans that stand alone) and `spans` (with linked weak parts).

    Null and empty texts have none; repeated rows are each returned.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), strong_spans(text).alias("base"), weak_spans(text).alias("weak"))
    rows = Workspace(docs.sparkSession, "secrets").write(rows, "parts")
    return with_added(rows.drop("weak"), link_parts(rows), KINDS).drop("row_key")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of each base kind, a digest of the base spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
