"""Texts rearranged for infilling, against a version that splits them into units one by one."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from strata.llm import infill
from strata.llm.bits import Bits

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plainly(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored_exactly(spark):
    rng = random.Random(3)
    texts = [None, "", "a", "é", "<", "Z{[@`z", "x <P> y", "\n\r\x00\t", "ab<" * 5, "𝄞a𝄞", "word " * 300_000, "same", "same"]
    texts += ["".join(rng.choices("abZé€𝄞 <>\n1@[`{", k=rng.randint(0, 60))) for _ in range(600)]
    rows = [(i if i % 50 else None, t, "kept", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, infill string, form int")
    done = infill.fill_in_middle(docs)
    restored = infill.original_text(F.col("infill.output"), F.col("infill.form"))
    found = done.select("doc_id", "text", "form", "infill", restored.alias("restored")).collect()
    assert len(found) == len(texts) and all(r.form == 1 for r in found)
    assert {r.infill.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.infill) == plainly(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_the_query_returns_digests_of_whole_texts(spark, small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    found = infill.document_infilling(spark, small).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id for r in found} == set(docs)
    for r in found:
        n, form, prefix, middle, output = plainly(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(docs[r.doc_id] or ""))


def test_bits_are_counted_and_found():
    rng = np.random.default_rng(1)
    flags = rng.random(64 * 300) < np.repeat(rng.random(300), 64)
    bits = Bits(np.packbits(flags, bitorder="little").view(np.uint64))
    places = np.flatnonzero(flags)
    assert (bits.select(np.arange(len(places))) == places).all()
    assert (bits.rank(np.arange(len(flags))) == np.cumsum(flags) - flags).all()
