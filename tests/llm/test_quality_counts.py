"""The quality model: counts by brute force, verdicts that no file layout changes, thresholds, and odd input."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from strata.llm import quality
from strata.llm.text import blocks, words


def hashes(text):
    """The text's words and neighbouring pairs, by hashing it alone."""
    return [v for block in blocks(pa.array([text], pa.string())) for v in quality.grams(words(block), 1)[1]]


def test_no_gram_spans_two_texts():
    rng = random.Random(1)
    texts = [None, "", "a", "ab b", " ", "é é", *["".join(rng.choices("abc é ", k=rng.randint(0, 20))) for _ in range(300)], ""]
    want = Counter(v for t in texts for v in hashes(t))
    known = np.array(sorted(want)[::2], np.uint64)
    found = quality.gram_counts(pa.array(texts), known)
    assert found[:-1].tolist() == [want[v] for v in known]
    assert found.sum() == sum(want.values())
    # Two words and their pair; a pair is not one of its words.
    assert len(set(hashes("a b"))) == 3


def test_best_threshold():
    assert -0.5 < quality.best_threshold(np.array([-0.1, -0.2, -0.3]), np.array([-0.5, -0.6])) <= -0.3
    assert quality.best_threshold(np.array([-0.1]), np.zeros(0)) == -np.inf


def corpus(spark):
    """Made-up documents: trusted ones talk of one set of things, distrusted ones of another."""
    rng = random.Random(3)
    good, bad = [f"word{i}" for i in range(60)], [f"junk{i}" for i in range(600)]
    rows = [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=80))) for i in range(160)]
    rows += [(200, None), (201, ""), (202, "short"), (203, rows[1][1]), (203, rows[1][1]), (None, rows[1][1])]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)], "doc_id long, quality int")
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ratio", "'x' as kept"), labels


def test_verdicts_do_not_depend_on_the_layout(spark):
    docs, labels = corpus(spark)
    found = []
    for n in (1, 7):
        dealt = docs.repartition(n)
        rows = quality.assess(dealt, quality.trusted_model(dealt, labels)).select("doc_id", "ratio", "kept").collect()
        found.append(sorted((tuple(r) for r in rows), key=str))
    assert found[0] == found[1]
    kept = {r[0]: r[2] for r in found[0]}
    assert [i for i in range(120, 160) if kept[i] != (i % 4 != 0)] == []
    assert (kept[200], kept[201], kept[202], kept[203], kept[None]) == (False, False, False, True, True)


def test_without_labels_or_documents(spark):
    docs, labels = corpus(spark)
    model = quality.trusted_model(docs, labels.limit(0))
    assert quality.assess(docs, model).where("kept = base_failed").count() == 0
    assert quality.assess(docs.limit(0), quality.trusted_model(docs.limit(0), labels)).count() == 0
