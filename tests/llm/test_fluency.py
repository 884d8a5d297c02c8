"""Language-model scores, against a model in plain dictionaries; made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import fluency
from strata.llm.trie import Rising

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(rows: list[tuple], prior: float) -> list[tuple]:
    tokens = [[re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(r[1] or "")] + [None] for r in rows]
    learned = [t for t, r in zip(tokens, rows, strict=True) if r[2]]
    one = Counter(w for t in learned for w in t)
    two = Counter(p for t in learned for p in zip([None, *t], t, strict=False))
    size = sum(one.values()) + len(one) + 1
    base = lambda w: (one[w] + 1) / size
    model = lambda v, w: (two[v, w] + prior * base(w)) / (one[v] + prior)
    return [
        (r[0], bool(r[2]), len(t), sum(one[w] > 0 for w in t), sum(one.values()), sum(math.log10(base(w)) for w in t),
         sum(math.log10(model(v, w)) for v, w in zip([None, *t], t, strict=False)))
        for r, t in zip(rows, tokens, strict=True)
    ]


@pytest.mark.parametrize(("shard", "frequent"), [(1 << 40, 1 << 40), (500, 1 << 40), (500, 30), (300, 0)])
def test_scores_equal_a_plain_model(spark, shard, frequent):
    rng = random.Random(6)
    vocabulary = [f"w{int(rng.expovariate(0.05))}" for _ in range(400)]
    texts = [None, "", " \n", "The the THE", "é É x", "one " * 3000, "same text", "same text"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 90))) for _ in range(150)]
    rows = [(None if i == 3 else i // 2 if i in (6, 7) else i + 100, t, (True, True, False, None)[i % 4], 0) for i, t in enumerate(texts)]
    rows[7] = rows[6]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean, tokens int").repartition(3)
    found = fluency.text_scores(docs, F.col("known"), prior=5.0, shard=shard, frequent=frequent).collect()
    order = lambda r: (r[0] is None, r[0] or 0)
    for got, expected in zip(sorted(map(tuple, found), key=order), sorted(plainly(rows, 5.0), key=order), strict=True):
        assert got[:5] == expected[:5]
        assert got[5] == pytest.approx(expected[5], abs=1e-6)
        assert got[6] == pytest.approx(expected[6], abs=0.02 * got[2])


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    assert fluency.text_scores(docs.limit(0), F.lit(True)).count() == 0
    (row,) = fluency.text_scores(docs, F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


@pytest.mark.parametrize("top", [0, 3, 1000, 1 << 40, (1 << 64) - 1])
def test_rising_numbers_are_read_and_searched(top):
    rng = np.random.default_rng(2)
    values = np.unique(rng.integers(0, top, 800, dtype=np.uint64, endpoint=True))
    level = Rising(values)
    assert (level.at(np.arange(len(values))) == values).all()
    asked = np.r_[values, rng.integers(0, top, 500, dtype=np.uint64, endpoint=True)]
    assert (level.successor(asked) == np.searchsorted(values, asked)).all()
