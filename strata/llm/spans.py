"""Places of pattern matches in texts, as native Spark expressions.

Spark returns the matches of a pattern but not where they are. Splitting a text
by the same pattern gives what stands between them, so running sums over the
lengths of both give every place, in time that grows with the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,text:string,value:string>"
#: Numbers that are summed up in one go; longer lists are summed by parts of this size.
_PART = 256


def sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it.

    A growing list is copied for each number added, so lists are kept short:
    sums run within parts, then over the parts.
    """
    def running(numbers: Column) -> Column:
        empty = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(numbers, empty, lambda done, n: F.struct(
            (done["total"] + n).alias("total"), F.concat(done["sums"], F.array(done["total"])).alias("sums")))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_PART))
    parts = F.transform(starts, lambda i: running(F.slice(values, i, _PART)))
    shifted = lambda parts: F.zip_with(
        parts, running(F.transform(parts, lambda p: p["total"]))["sums"], lambda p, before: F.transform(p["sums"], lambda x: x + before))
    # A list of one holds the parts, so that they are worked out once.
    return F.flatten(F.get(F.transform(F.array(parts), shifted), F.lit(0)))


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, only_if: Column | None = None) -> Column:
    """Leftmost matches that do not overlap, as an array of `SPAN` in order.

    `start` counts characters from 0 and `end` is exclusive; `value` is the
    pattern's `group`. `only_if` is a cheap test that holds for every text
    with a match.
    """
    everything = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else everything
    empty = F.array().cast(f"array<{SPAN}>")
    matches = F.arrays_zip(everything.alias("text"), values.alias("value"), F.split(text, pattern, -1).alias("gap"))
    # The gap after the last match has none of its own.
    matches = F.transform(F.filter(matches, lambda m: m["text"].isNotNull()), lambda m: F.struct(
        m["text"].alias("text"), m["value"].alias("value"), F.length(m["gap"]).alias("gap"), F.length(m["text"]).alias("size")))

    def placed(found: Column) -> Column:
        def span(match: Column, before: Column) -> Column:
            start = before + match["gap"]
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + match["size"]).alias("end"),
                            match["text"].alias("text"), match["value"].alias("value")).cast(SPAN)

        return F.zip_with(found, sums_before(F.transform(found, lambda m: m["gap"] + m["size"])), span)

    found = F.get(F.transform(F.array(matches), placed), F.lit(0))
    tested = F.coalesce(text, F.lit("")).rlike(pattern) if only_if is None else F.coalesce(only_if, F.lit(False))
    return F.when(tested, found).otherwise(empty)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def by_place(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans by start, then in the order of `kinds`, then by end."""
    rank = lambda s: F.array_position(F.lit(list(kinds)), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("a"), rank(s).alias("b"), s["end"].alias("c"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def with_added(rows: DataFrame, added: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Rows (`row_key`, `base`) with `spans`: the base spans and those `added` (`row_key`, `span`) to the same row.

    Rows equal in `row_key` are repeated rows and get the same spans. Only the
    added spans are grouped; a group lies within one text.
    """
    more = added.dropDuplicates(["row_key", "span"]).groupBy("row_key").agg(F.collect_list("span").alias("_more"))
    both = F.when(F.col("_more").isNull(), F.col("base")).otherwise(F.concat("base", "_more"))
    return rows.join(more, "row_key", "left").withColumn("spans", by_place(both, kinds)).drop("_more")
