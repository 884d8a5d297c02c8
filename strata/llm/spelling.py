"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

Every word gets an end mark and is turned to start at each of its letters
(permuterm rotations). Turned so that an edited letter comes last, two words
that differ in that letter have the same beginning, and a word that lacks the
letter is that beginning itself. So all words that one edit at one place can
join lie in one prefix range of the sorted rotations. A range has one word for
each letter of the alphabet at most, and is scanned once without pairing its words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.workspace import Workspace

END = "\0"
#: Code points and occurrences that a word needs, and how many times as frequent the form is that it varies.
LENGTH = 7
OCCURRENCES = 2
RATIO = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column, least: int = 1) -> Column:
    """All runs of at least `least` Latin letters in a text, with A-Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def rotations(words: DataFrame) -> DataFrame:
    """Each word (`word`, `n`) as `range` and `last`: a rotation whole (`last` is empty), and cut before its last letter."""
    turned = lambda start, end: F.concat(F.substring("word", start, F.length("word")), F.lit(END), F.substring("word", F.lit(1), end))
    whole = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.struct(turned(i + 1, i).alias("range"), F.lit("").alias("last")))
    cut = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.struct(turned(i + 1, i - 1).alias("range"), F.substring("word", i, F.lit(1)).alias("last")),
    )
    return words.select("n", F.explode(F.concat(whole, cut)).alias("turn")).select("n", "turn.*")


def near_words(words: DataFrame) -> DataFrame:
    """For each word (`word`, `n`): `n_near` (words one edit away) and `best` (the most frequent of them, `rank` and `word`).

    A letter can be taken from a run of equal letters at several places with
    one result. Only the last of them counts, so no neighbour is met twice.
    """
    span = Window.partitionBy("range").orderBy(F.col("last") == "", F.col("n").desc(), "last")
    span = span.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    whole, single = F.col("last") == "", ~F.startswith(F.col("range"), F.col("last"))
    member = F.struct("n", "last")
    scanned = rotations(words).select(
        "range", "last", "n",
        F.count(F.when(~whole, 1)).over(span).alias("edits"),
        F.first(member).over(span).alias("first"),
        F.nth_value(member, 2).over(span).alias("second"),
        F.count(F.when(~whole & single, 1)).over(span).alias("longer"),
        F.first(F.when(~whole & single, member), ignorenulls=True).over(span).alias("longest"),
        F.max(F.when(whole, F.col("n"))).over(span).alias("shorter"),
    )
    spelled = lambda letter: F.concat(F.substring_index("range", END, -1), letter, F.substring_index("range", END, 1))
    ranked = lambda n, letter: F.struct((-n).alias("rank"), spelled(letter).alias("word"))
    has_shorter = single & F.col("shorter").isNotNull()
    other = F.when(F.col("first.last") != F.col("last"), F.col("first")).otherwise(F.col("second"))
    replaced = F.when(F.col("edits") > 1, ranked(other["n"], other["last"]))
    shortened = F.when(has_shorter, ranked(F.col("shorter"), F.lit("")))
    lengthened = F.when(F.col("longer") > 0, ranked(F.col("longest.n"), F.col("longest.last")))
    found = scanned.select(
        spelled(F.col("last")).alias("word"), "n",
        F.when(whole, F.col("longer")).otherwise(F.col("edits") - 1 + has_shorter.cast("int")).alias("near"),
        F.when(whole, lengthened).otherwise(F.least(replaced, shortened)).alias("best"),
        F.endswith(F.col("range"), F.lit(END)).alias("_always"),
    )
    # One rotation of each word stays in any case, so words without neighbours keep their row.
    found = found.where((F.col("near") > 0) | F.col("_always"))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(
    words: DataFrame, length: int = LENGTH, occurrences: int = OCCURRENCES, ratio: int = RATIO
) -> DataFrame:
    """Words with the form that they vary: `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    `words` has one row for each occurrence of a `word`; other columns play no
    part. Nulls, words under `length` code points or `occurrences`, and words
    that hold the character U+0000 are left out. Of the words that one
    inserted, deleted or replaced code point makes from a word (`n_near`), the
    most frequent is its `form` if it occurs `ratio` times as often (ties: the
    first in code point order). `root` is where forms of forms end, the word
    itself if it has none.
    """
    if ratio < 2:
        raise ValueError(f"ratio must be 2 or more, not {ratio}: forms could lead in circles")
    ws = Workspace(words.sparkSession, "spelling")
    usable = words.select("word").where((F.length("word") >= length) & ~F.contains(F.col("word"), F.lit(END)))
    counted = ws.write(usable.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= occurrences), "words")
    varies = -F.col("best.rank") >= ratio * F.col("n")
    found = near_words(counted).select(
        "word", "n", "n_near", F.when(varies, F.col("best.word")).alias("form"), F.when(varies, -F.col("best.rank")).alias("form_n")
    )
    found = ws.write(found, "forms")
    # Each form occurs `ratio` times as often, so chains are short; every step doubles what it follows.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for step in range(math.ceil(math.log2(max(math.log(most, ratio), 1)))):
        further = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        roots = ws.write(
            roots.join(further, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_next", "root").alias("root")), f"roots_{step}"
        )
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
