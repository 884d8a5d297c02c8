"""Personal data in texts: patterns that prove themselves, and further candidates judged by boosted trees.

E-mail addresses, IP addresses, payment cards and telephone numbers that pass
their checks are taken as they are. Looser patterns then propose anything like
them. Gradient-boosted trees learn what such data looks like, by its format and
by what stands around it, from checked spans whose proof is taken away: the @
of an address is spelled out and the + of a number dropped. Counter-examples are
proven to be something else. Proposals that can be neither proved nor disproved
are judged, with a threshold for each kind that holds on examples kept out of
learning. Everything runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import count_kind, find_spans, listed, with_added
from strata.sources.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")
#: Share of the taken examples that must be personal data, among those kept out of learning.
PRECISION = 0.95
#: One in so many examples is kept out of learning, to set the thresholds.
HELD_OUT = 4
#: Characters read on each side of a proposal.
CONTEXT = 12

# Each pattern equals the plain one, but tries a run of characters only from its start, or from where the last match ended.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_NUMBER = r"[0-9(][\x20().0-9-]{5,}[0-9]"
_SPELLED = r"[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]+)++"

_PROSE = r"[A-Za-z0-9._%+-]{1,64}\x20at\x20[A-Za-z0-9-]+\.\x20[A-Za-z0-9-]+"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    digit = lambda i: F.substring(F.reverse(number), i, F.lit(1)).cast("int")
    value = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def checked_spans(text: Column) -> Column:
    """Matches that pass the checks of their kind, by kind and start."""
    size = lambda s: F.length(digits(s["text"]))
    ip = F.filter(
        find_spans(text, "ip", _IP),
        lambda s: F.forall(F.split(s["text"], r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.right(part, F.lit(3)).cast("int") <= 255)),
    )
    card = F.filter(find_spans(text, "card", _CARD), lambda s: size(s).between(13, 19))
    card = F.filter(card, lambda s: passes_luhn(digits(s["text"])))
    phone = F.filter(find_spans(text, "phone", _PHONE, only_if=text.contains("+")), lambda s: size(s).between(9, 15))
    return F.concat(find_spans(text, "email", _EMAIL, only_if=text.contains("@")), ip, card, phone)


def _in_context(text: Column, span: Column, kind: Column, shown: Column) -> Column:
    """A span as `shown`, with the text on both sides."""
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), shown.alias("text"),
        F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(text, span["end"] + 1, F.lit(CONTEXT)).alias("after"),
    )


def proposals(text: Column) -> Column:
    """Anything that looks like contact data or a number of it, with the text on both sides."""
    spelled = find_spans(text, "email", _SPELLED, only_if=F.lower(text).rlike(r"[(\[]at[)\]]"))
    found = F.concat(spelled, find_spans(text, "phone", _NUMBER))
    kind = lambda s: F.when(s["kind"] == "email", "email").when(s["text"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip").when(
        F.length(digits(s["text"])) > 15, "card").otherwise("phone")
    return F.transform(found, lambda s: _in_context(text, s, kind(s), s["text"]))


def _bracketed(text: Column) -> Column:
    """The word "at" in one of the ways that it is written in addresses."""
    return F.when(F.xxhash64(text) % 2 == 0, " [at] ").otherwise("(at)")


def disguised(text: Column, base: Column) -> Column:
    """Checked addresses and telephone numbers as they look without the sign that proves them."""
    def shown(s: Column) -> Column:
        host = F.substring_index(s["text"], "@", -1)
        host = F.when(F.xxhash64(host, s["text"]) % 2 == 0, F.replace(host, F.lit("."), F.lit(" [dot] "))).otherwise(host)
        spelled = F.concat(F.substring_index(s["text"], "@", 1), _bracketed(s["text"]), host)
        return F.when(s["kind"] == "email", spelled).otherwise(F.ltrim(s["text"], F.lit("+")))

    return F.transform(F.filter(base, lambda s: s["kind"].isin("email", "phone")), lambda s: _in_context(text, s, s["kind"], shown(s)))


def sentences(text: Column) -> Column:
    """Sentences that end after "at" and a word, written like spelled-out addresses, which they are not."""
    found = find_spans(text, "email", _PROSE, only_if=text.contains(" at "))
    return F.transform(found, lambda s: _in_context(text, s, s["kind"], F.replace(s["text"], F.lit(" at "), _bracketed(s["text"]))))


def _features(row: DataFrame) -> DataFrame:
    text, before, after = F.col("proposal.text"), F.col("proposal.before"), F.col("proposal.after")
    columns = {
        "length": F.length(text), "digits": F.length(digits(text)), "groups": F.size(F.split(text, "[^0-9]+")),
        "dots": F.regexp_count(text, F.lit(r"\.")), "blanks": F.regexp_count(text, F.lit(" ")),
        "bracket": text.contains("("), "first": F.coalesce(F.substring(digits(text), 1, 1).try_cast("int"), F.lit(-1)),
        "letter_before": before.rlike(r"[\p{L}_=]$"), "letter_after": after.rlike(r"^[\p{L}_]"),
        "address": F.col("proposal.kind") == "email", "new_sentence": text.rlike(r"\.\x20"), "label_before": before.rlike(r"(?i)(tel|phone|call|fax|mobile|card|mail|ip)[^\p{L}]*$"),
        "quoted": before.rlike("[\"']$"), "ends_line": after.rlike(r"^\s*$"),
    }
    named = row.withColumns({f"f_{k}": c.cast("double") for k, c in columns.items()})
    return VectorAssembler(inputCols=[f"f_{k}" for k in columns], outputCol="features").transform(named)


def examples(rows: DataFrame) -> DataFrame:
    """Proposals with `label`: 1 for personal data, 0 for what is proven to be none of its kind, null for the open ones.

    Numbers are no telephone numbers if they are checked cards or IP addresses,
    or fail the checks of what they look like.
    """
    meets = lambda kinds: F.exists("base", lambda b: b["kind"].isin(*kinds) & (b["start"] < F.col("proposal.end")) & (b["end"] > F.col("proposal.start")))
    possible = F.when(F.col("proposal.kind") == "email", F.col("proposal.text").rlike("[A-Za-z]{2}$")).otherwise(
        (F.col("proposal.kind") == "phone") & F.length(digits(F.col("proposal.text"))).between(9, 15))
    proposed = rows.select("row_key", "base", F.explode("proposals").alias("proposal")).where(~meets(("email", "phone")))
    proposed = proposed.select("row_key", "proposal", F.when(meets(("ip", "card")) | ~possible, 0).alias("label"))
    known = [rows.select("row_key", F.explode(c).alias("proposal"), F.lit(label).alias("label")) for c, label in (("disguised", 1), ("sentences", 0))]
    return proposed.union(known[0]).union(known[1])


def thresholds(scored: DataFrame) -> dict[str, float]:
    """For each kind, the least probability, from 0.5 on, above which `PRECISION` of the examples are personal data.

    A row stands for as many equal examples as its `examples` says.
    """
    cut = F.floor(F.col("probability") * 100).cast("int").alias("cut")
    kind = F.when(F.col("kind") == "email", "email").otherwise("phone").alias("kind")
    right, every = F.sum(F.col("label") * F.col("examples")), F.sum("examples")
    counts = scored.groupBy(kind, cut).agg(right.alias("right"), every.alias("all")).collect()  # 101 rows a kind at most
    at = {(r["kind"], r["cut"]): (r["right"], r["all"]) for r in counts}
    found = {}
    for name in ("email", "phone"):
        right = every = 0
        for cut in range(100, 49, -1):
            more = at.get((name, cut), (0, 0))
            right, every = right + more[0], every + more[1]
            if right and right >= PRECISION * every:
                found[name] = cut / 100
    return found


def judged(rows: DataFrame) -> DataFrame:
    """Spans (`row_key`, `span`) that the trees add to rows with `base`, `proposals`, `disguised` and `sentences`.

    Without examples of both labels, nothing is added.
    """
    seen = _features(examples(rows))
    span = F.struct("proposal.kind", "proposal.start", "proposal.end", "proposal.text", F.col("proposal.text").alias("value"))
    known, nothing = seen.where(F.col("label").isNotNull()), seen.where(F.lit(False)).select("row_key", span.alias("span"))
    # Parts are dealt by text, so examples of one text are not on both sides.
    part = (F.pmod(F.xxhash64(F.lit("part"), "row_key"), F.lit(HELD_OUT)) == 0).alias("held_out")
    # Examples that look alike to the trees become one row that weighs as much as all of them.
    alike = known.groupBy("label", "features", F.col("proposal.kind").alias("kind"), part).agg(F.count("*").cast("double").alias("examples"))
    alike = Workspace(rows.sparkSession, "personal_data").write(alike, "examples")
    learned = alike.where(~F.col("held_out"))
    if learned.select("label").distinct().count() < 2:
        return nothing
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=3, weightCol="examples").fit(learned)
    probability = vector_to_array("probability")[1]
    least = thresholds(trees.transform(alike.where("held_out")).select("kind", "label", "examples", probability.alias("probability")))
    if not least:
        return nothing
    enough = F.coalesce(*[F.when(F.col("proposal.kind") == kind, probability >= p) for kind, p in least.items()])
    return trees.transform(seen.where(F.col("label").isNull())).where(enough).select("row_key", span.alias("span"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each document: doc_id, `base` (checked spans, by kind and start) and `spans` (with those the trees add).

    Null and empty texts have none; repeated rows are each returned.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"), checked_spans(text).alias("base"))
    rows = rows.select(
        "doc_id", "row_key", "base", proposals(text).alias("proposals"),
        disguised(text, F.col("base")).alias("disguised"), sentences(text).alias("sentences"),
    )
    rows = Workspace(docs.sparkSession, "personal_data").write(rows, "candidates")
    return with_added(rows.select("doc_id", "row_key", "base"), judged(rows), KINDS).drop("row_key")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts of each checked kind, a digest of those spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    kind_first = F.array_sort(F.transform("spans", lambda s: F.struct(
        F.array_position(F.lit(list(KINDS)), s["kind"]).alias("a"), s["start"].alias("b"), s["end"].alias("c"), s.alias("span"))))
    return found.select(
        "doc_id", *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.transform(kind_first, lambda k: k["span"])).alias("spans"),
    )
