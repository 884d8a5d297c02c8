"""Spelling variants, against a version that compares all words in pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plainly(words: list[str | None], length: int, occurrences: int, ratio: int) -> dict[str, tuple]:
    n = Counter(w for w in words if w and len(w) >= length)
    n = {w: k for w, k in n.items() if k >= occurrences}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("alphabet", ["ab", "aé𝄞z"])
def test_variants_equal_comparing_all_pairs(spark, alphabet):
    rng = random.Random(5)
    distinct = {"".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(150)}
    words = [w for w in sorted(distinct) for _ in range(rng.choice([1, 2, 3, 7, 20, 50, 450]))] + [None, "", "", "ab\0ab", "ab\0ab"]
    rows = [(w, "x", 1) for w in words]
    table = spark.createDataFrame(rows, "word string, form string, n int")
    found = spelling.spelling_variants(table, length=2, occurrences=2, ratio=3).collect()
    assert len({r.word for r in found}) == len(found)
    expected = plainly([w for w in words if w and "\0" not in w], 2, 2, 3)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert any(form and root != form for form, root, *_ in expected.values())
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_runs_of_letters(spark):
    texts = [None, "", "Ça VA×bien, ÉTÉ-l'Été 3x4", "a" * 100_000 + " b", "ab abc"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(spelling.letter_runs(F.col("text"), 2).alias("runs"))
    assert [r.runs for r in rows.collect()] == [[], [], ["Ça", "va×bien", "ÉtÉ", "Été"], ["a" * 100_000], ["ab", "abc"]]


def test_a_ratio_that_allows_circles_is_refused(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([("word",)], "word string"), ratio=1)
