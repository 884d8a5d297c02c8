"""Places of matches in texts with very many of them; addresses are made up."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from strata.llm import personal_data
from strata.llm.spans import find_spans


def test_places_equal_a_plain_search(spark):
    texts = [None, "", "ab", "aab", "xaaé𝄞ab a", "ab" * 300, "xab," * 700 + "é", "b" * 600]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", find_spans(F.col("text"), "k", "a+(b?)", 1).alias("spans")).collect()
    for r in found:
        expected = [("k", m.start(), m.end(), m[0], m[1]) for m in re.finditer("a+(b?)", r.text or "")]
        assert [tuple(s) for s in r.spans] == expected


@pytest.mark.parametrize("text", ["x[at]a" + ".a" * 20_000, "a@b" + ".c" * 20_000])
def test_long_addresses_are_found_whole(spark, text):
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = personal_data.find_personal_data(table).collect()
    assert [(s.start, s.end) for s in row.base] == ([(0, len(text))] if "@" in text else [])


def test_time_grows_with_the_matches(spark):
    def seconds(n: int) -> float:
        rows = spark.createDataFrame([(" ".join(f"10.0.{i % 200}.{i % 250}" for i in range(n)),)], "text string")
        began = time.perf_counter()
        assert rows.select(F.size(find_spans(F.col("text"), "ip", personal_data._IP))).first()[0] == n
        return time.perf_counter() - began

    seconds(100)
    assert seconds(40_000) < 4 * seconds(10_000) * 2 + 2
