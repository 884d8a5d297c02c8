"""Thresholds of the personal data model count every example."""

from __future__ import annotations

from strata.llm.personal_data import thresholds


def test_a_row_counts_as_often_as_its_examples(spark):
    rows = [("phone", 1, 99.0, 0.9), ("phone", 0, 1.0, 0.9), ("phone", 0, 50.0, 0.6)]
    scored = spark.createDataFrame(rows, "kind string, label int, examples double, probability double")
    assert thresholds(scored) == {"phone": 0.61}
