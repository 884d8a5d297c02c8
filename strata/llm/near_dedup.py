"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its word shingles, each hashed once. Documents with
equal sets form a class, and all further work is on classes. A class keeps its
`k` smallest hashes in order (the sketch); similar sets keep long equal runs of
them, so inverted lists are keyed by runs of a few neighbouring sketch values.

A list is not expanded into pairs. Every member is compared with one centre of
the list, on the full sets. Members like the centre are linked through it. For
the others the exact difference to the centre tells which members could still
be alike: if `y` is not like the centre but like `x`, then `y` shares more than
half of what `x` differs by. Lists keyed by the rarest of those differences take
the place of the list, and the large ones are compared with a centre of their own
first. Of their members, only those are paired that no links have brought
together yet, and whose differences that no other list could explain leave room
for a link. The sketch of such a pair's union estimates what the sets share, and
pairs that are clearly apart go before the full sets are read. So all groups are
found whole, and a large group of copies costs a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.components import connected_components
from strata.llm.rows import split_by_keys
from strata.llm.text import blocks, mix, windows, words
from strata.sources.workspace import Workspace

_COMPARED = "centre long, member long, linked boolean, differs array<long>, size long, shown int, asked int"

#: Words in a shingle, and the share (in percent) of common shingles that links two documents.
WIDTH = 5
PERCENT = 80
#: Hashes that a sketch keeps. Two sets at the threshold have no equal run of four among them
#: in fewer than one of a million cases; sets of up to this size are compared without any miss.
KEPT = 64
#: By how many percentage points an estimate from sketches may fall short: six standard deviations at the threshold.
MARGIN = 30
#: Members from which on a list of differences is compared with a centre before its members are paired.
CROWD = 8
#: Lengths of the runs that key a set, with the least and most shingles of such sets. Few shingles with few
#: differences still leave runs of the shorter lengths; sets of similar size have a length in common.
RUNS = ((1, 1, 3), (2, 3, 9), (3, 6, 22), (4, 16, 1 << 62))

_SKETCH = [
    T.StructField("row_key", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("class_a", T.LongType()),
    T.StructField("class_b", T.LongType()), T.StructField("sketch", T.ArrayType(T.LongType())),
]


def run_keys(sketch: Column, n: Column) -> Column:
    """Keys of the runs of neighbouring values in the sketch of a set of `n` shingles."""
    def keys(length: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(sketch) - length, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(F.lit(length), *[F.get(sketch, i + k) for k in range(length)]))

    none = F.array().cast("array<long>")
    return F.array_distinct(F.concat(*[F.when(n.between(low, high), keys(length)).otherwise(none) for length, low, high in RUNS]))


def may_be_alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two sketches leave it open that their sets share `percent` of their union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return common * 100 >= F.size(union) * (percent - MARGIN)


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for block in blocks(column):
        n = len(block.offsets) - 1
        doc, _, value = windows(words(block, fold_case=True), n, width)
        order = np.lexsort((value, doc))
        doc, value = doc[order], value[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
        doc, value = doc[new], value[new]
        ends = np.searchsorted(doc, np.arange(n + 1))
        yield from (value[ends[i] : ends[i + 1]] for i in range(n))


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(kind.to_pandas_dtype()), kind))


def _sketches(width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, a, b, kept = [], [], [], []
            for values in _shingle_sets(batch["text"], width):
                size.append(len(values))
                a.append(mix(values + np.uint64(1)).sum(dtype=np.uint64))
                b.append(mix(values ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                kept.append(values[:KEPT] >> np.uint64(1))  # signed numbers in the same order
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["row_key"], pa.array(size, pa.int64()),
                    pa.array(np.array(a, np.uint64).view(np.int64)), pa.array(np.array(b, np.uint64).view(np.int64)),
                    _lists(kept, pa.int64()),
                ],
                ["doc_id", "row_key", "n_shingles", "class_a", "class_b", "sketch"],
            )

    return task


def _full_sets(width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.view(np.int64) for x in _shingle_sets(batch["text"], width)]
            for at in range(0, len(sets), 500):
                part = sets[at : at + 500]
                yield pa.RecordBatch.from_arrays([batch["node"][at : at + 500], _lists(part, pa.int64())], ["node", "shingles"])

    return task


def _as_arrays(column: pa.Array) -> list[np.ndarray]:
    flat, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
    ends = ends - ends[0]
    return [flat[ends[i] : ends[i + 1]] for i in range(len(ends) - 1)]


def _compare(percent: int):
    """Link a member with its centre, and say by how many of its differences its other links can be found."""
    slack = (100 - percent) / (100 + percent)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, differs, size, shown, asked = [], [], [], [], []
            for centre, member in zip(_as_arrays(batch["centre_set"]), _as_arrays(batch["member_set"]), strict=True):
                common = np.intersect1d(centre, member, assume_unique=True)
                union = len(centre) + len(member) - len(common)
                linked.append(100 * len(common) >= percent * union)
                differs.append(mix(np.setxor1d(centre, member, assume_unique=True)).view(np.int64))
                size.append(len(member))
                # Linked sets differ in `slack` of their summed sizes at most.
                most = int(slack * len(member) * (1 + 100 / percent) + 1e-9) + 1
                half = int((len(differs[-1]) + slack * (len(centre) - len(member))) / 2 + 1e-9)
                shown.append(min(most, len(differs[-1]) - half))
                asked.append(0 if linked[-1] else most)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["centre"], batch["member"], pa.array(linked, pa.bool_()), _lists(differs, pa.int64()),
                    pa.array(size, pa.int64()), pa.array(shown, pa.int32()), pa.array(asked, pa.int32()),
                ],
                ["centre", "member", "linked", "differs", "size", "shown", "asked"],
            )

    return task


def _stars(lists: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Compare-with-centre pairs (`centre`, `member`, `wide`) of lists (`key`, `node`) of two nodes or more.

    The first choice for a list is the node that shares most lists with
    others. A node then takes the centre that most of its lists have, and a
    list of three or more the one that most of its nodes took, so a group of
    copies is compared with one text. Members of such `wide` lists may be alike
    besides.
    """
    sizes = lists.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    live = ws.write(lists.join(sizes, "key"), f"{name}_lists")
    weight = live.groupBy("node").agg(F.sum("_n").alias("_weight"))
    centre = live.join(weight, "node").groupBy("key").agg(F.max(F.struct("_weight", "node")).alias("centre"))
    centre = ws.write(centre, f"{name}_centres")
    wide = live.where(F.col("_n") > 2)
    hub = wide.join(centre, "key").groupBy("node", "centre").agg(F.count(F.lit(1)).alias("_votes"))
    hub = hub.groupBy("node").agg(F.max(F.struct("_votes", "centre"))["centre"].alias("hub"))
    votes = wide.join(hub, "node").groupBy("key", "hub").agg(F.count(F.lit(1)).alias("_votes"))
    shared = votes.groupBy("key").agg(F.max(F.struct("_votes", "hub"))["hub"].alias("hub"))
    centre = centre.join(shared, "key", "left").select("key", F.coalesce("hub", "centre")["node"].alias("centre"))
    pairs = live.join(centre, "key").where(F.col("node") != F.col("centre"))
    return ws.write(pairs.groupBy("centre", F.col("node").alias("member")).agg((F.max("_n") > 2).alias("wide")), f"{name}_stars")


def _better_centres(compared: DataFrame) -> DataFrame:
    """Stars around the member nearest to what most members have, where the centre itself is further away.

    What most members differ by from their centre is the centre's own doing.
    """
    apart = compared.select("centre", "member", F.explode("differs").alias("element"))
    size = compared.groupBy("centre").agg(F.count(F.lit(1)).alias("_size"))
    usual = apart.groupBy("centre", "element").agg(F.count(F.lit(1)).alias("_members")).join(size, "centre")
    usual = usual.where((F.col("_members") * 2 > F.col("_size")) & (F.col("_size") > 2)).select("centre", "element")
    gain = apart.join(usual, ["centre", "element"]).groupBy("centre", "member").agg(F.count(F.lit(1)).alias("_usual"))
    away = F.size("differs") - 2 * F.col("_usual")
    best = compared.join(gain, ["centre", "member"]).groupBy("centre").agg(F.min(F.struct(away.alias("away"), "member")).alias("best"))
    best = best.where(F.col("best.away") < 0).select(F.col("centre").alias("_old"), F.col("best.member").alias("_new"))
    moved = compared.join(best, F.col("centre") == F.col("_old"))
    around = moved.select(F.col("_new").alias("centre"), "member", "_old").union(
        best.select(F.col("_new").alias("centre"), F.col("_old").alias("member"), "_old")
    )
    return around.where(F.col("centre") != F.col("member"))


def _difference_lists(compared: DataFrame) -> DataFrame:
    """Lists (`key`, `node`) of members that differ from their centre by the same shingle.

    A member is listed under its rarest differences only: it `shows` itself
    under the first `shown` of them, and `asks` for others under the first
    `asked`. Those that no other member has count, but need no list. `ahead`
    differences of the member are rarer than the list's, and `rest` are not.
    """
    compared = compared.dropDuplicates(["centre", "member"])
    apart = compared.select("centre", "member", F.explode("differs").alias("element"))
    shared = apart.groupBy("centre", "element").agg(F.count(F.lit(1)).alias("_members")).where(F.col("_members") > 1)
    common = (
        apart.join(shared, ["centre", "element"]).groupBy("centre", "member")
        .agg(F.sort_array(F.collect_list(F.struct("_members", "element")))["element"].alias("common"))
    )
    alone = F.size("differs") - F.size("common")
    used = F.slice("common", F.lit(1), F.greatest(F.greatest("shown", "asked") - alone, F.lit(0)))
    listed = compared.join(common, ["centre", "member"]).select(
        "centre", F.col("member").alias("node"), "size", "shown", "asked", F.size("differs").alias("_all"), alone.alias("_alone"),
        F.posexplode(used).alias("_at", "element"),
    ).withColumn("ahead", F.col("_alone") + F.col("_at"))
    return listed.select(
        F.xxhash64("centre", "element").alias("key"), "node", "size", "ahead", (F.col("_all") - F.col("ahead")).alias("rest"),
        (F.col("ahead") < F.col("shown")).alias("shows"), (F.col("ahead") < F.col("asked")).alias("asks"),
    )


def _crowds(lists: DataFrame) -> DataFrame:
    """The large lists (`key`, `node`) of members that are not like their centre and may be like each other."""
    apart = lists.where("shows AND asks").select("key", "node")
    large = apart.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= CROWD)
    return apart.join(large, "key", "left_semi")


def _pairs_between_groups(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (`centre`, `member`) of difference lists that have different roots and may be alike.

    In the rarest difference that two members share, all that is `ahead` sets
    them apart, and so does what one has more of in the `rest`. Pairs go where
    that alone is more than linked sets of their sizes differ by.
    """
    asking = lists.where("asks").select("key", *[F.col(c).alias(f"_{c}") for c in ("node", "root", "size", "ahead", "rest", "shows")])
    apart = F.col("ahead") + F.col("_ahead") + F.abs(F.col("rest") - F.col("_rest"))
    near = apart * (100 + percent) <= (F.col("size") + F.col("_size")) * (100 - percent)
    # Of two members that both show themselves and ask, one side is enough.
    once = ~(F.col("asks") & F.col("_shows")) | (F.col("node") < F.col("_node"))
    pairs = lists.where("shows").join(asking, "key").where((F.col("root") != F.col("_root")) & near & once)
    return pairs.select(F.least("node", "_node").alias("centre"), F.greatest("node", "_node").alias("member")).distinct()


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """For each document: `row_key`, `doc_id`, `n_shingles`, `component_id`, `kept` and `group_key`.

    `docs` needs doc_id and text. `row_key` is a hash of both; rows equal in
    both are each returned. `component_id` is the smallest doc_id of all that
    can be reached by links, and `kept` says that it is the row's own; a null
    doc_id is no candidate for it, and is kept where all of a group are null.
    Null, empty and blank texts have no shingles and are linked with nothing,
    not even each other. `group_key` is equal within a component, null for
    texts without words. `percent` must be 80 or more: the runs that bring
    documents together are too long to find looser links.
    """
    if percent < 80:
        raise ValueError(f"percent must be 80 or more, not {percent}: looser links would be missed")
    ws = Workspace(docs.sparkSession, "near_dedup")
    key = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", key.alias("row_key"), "text")
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), *_SKETCH])
    sketches = texts.mapInArrow(_sketches(width), schema)
    sketches = sketches.withColumn("node", F.when(F.col("n_shingles") > 0, F.xxhash64("class_a", "class_b", "n_shingles")))
    sketches = ws.write(sketches.select("doc_id", "row_key", "n_shingles", "node", "sketch"), "sketches")
    classes = ws.write(
        sketches.where(F.col("node").isNotNull()).groupBy("node").agg(F.min(F.struct("row_key", "n_shingles", "sketch")).alias("one"))
        .select("node", "one.*"),
        "classes",
    )

    lists = classes.select(F.explode(run_keys(F.col("sketch"), F.col("n_shingles"))).alias("key"), "node")
    stars = _stars(lists, ws, "run")
    members = stars.select(F.col("centre").alias("node")).union(stars.select(F.col("member"))).distinct()
    chosen = ws.write(members.join(classes, "node").select("node", F.col("row_key").alias("_row")), "chosen")
    wanted, _ = split_by_keys(texts, F.col("row_key"), chosen.select("_row"))
    wanted = wanted.join(chosen, F.col("row_key") == F.col("_row")).select("node", "text")
    sets = ws.write(wanted.mapInArrow(_full_sets(width), "node long, shingles array<long>").dropDuplicates(["node"]), "sets")

    def of(table: DataFrame, pairs: DataFrame) -> DataFrame:
        """The rows of a table by `node` that pairs need; the others are not moved."""
        nodes = pairs.select(F.col("centre").alias("_node")).union(pairs.select("member"))
        return split_by_keys(table, F.col("node"), nodes)[0]

    def compare(pairs: DataFrame, name: str, sets: DataFrame = sets) -> DataFrame:
        both = pairs.select("centre", "member").join(
            sets.select(F.col("node").alias("member"), F.col("shingles").alias("member_set")), "member"
        ).join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("centre_set")), "centre")
        return ws.write(both.mapInArrow(_compare(percent), _COMPARED), name)

    def still_open(found: DataFrame) -> DataFrame:
        return found.join(found.where(~F.col("linked")).select("centre").distinct(), "centre", "left_semi")

    first = compare(stars, "compared_with_centres")
    wide = still_open(first.join(stars.where("wide"), ["centre", "member"], "left_semi"))
    moved = ws.write(_better_centres(wide), "better_centres")
    second = compare(moved.select("centre", "member").distinct(), "compared_with_better_centres", of(sets, moved))
    stayed = wide.join(moved.select(F.col("_old").alias("centre")).distinct(), "centre", "left_anti")
    lists = ws.write(_difference_lists(stayed.union(still_open(second))), "difference_lists")
    crowds = _stars(_crowds(lists), ws, "crowd")
    crowds = compare(crowds, "compared_in_crowds", of(sets, crowds))
    found = [x.where("linked").select(F.col("centre").alias("a"), F.col("member").alias("b")) for x in (first, second, crowds)]
    found = found[0].union(found[1]).union(found[2])
    together = connected_components(found).select(F.col("node").alias("_node"), "root")
    lists = lists.join(together, F.col("node") == F.col("_node"), "left").drop("_node").withColumn("root", F.coalesce("root", "node"))
    pairs = ws.write(_pairs_between_groups(ws.write(lists, "lists_between_groups"), percent), "pairs_between_groups")
    sketches_of = of(classes, pairs)
    sketch = lambda role: sketches_of.select(F.col("node").alias(role), F.col("sketch").alias(f"{role}_sketch"))
    pairs = pairs.join(sketch("centre"), "centre").join(sketch("member"), "member")
    pairs = ws.write(pairs.where(may_be_alike(F.col("centre_sketch"), F.col("member_sketch"), percent)).select("centre", "member"), "pairs")
    third = compare(pairs, "compared_by_differences", of(sets, pairs)).where("linked").select(F.col("centre").alias("a"), F.col("member").alias("b"))
    roots = connected_components(found.union(third))

    rows = sketches.drop("sketch")
    least = rows.where(F.col("node").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("least"))
    least = least.join(roots, "node", "left").withColumn("group_key", F.coalesce("root", "node"))
    groups = least.groupBy("group_key").agg(F.min("least").alias("component_id"))
    least = least.select("node", "group_key").join(groups, "group_key").select(F.col("node").alias("_node"), "group_key", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return ws.keep(rows.join(least, F.col("node") == F.col("_node"), "left").select(
        "row_key", "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"), "group_key",
    ), "groups")


def without_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents without all but one of each group of near duplicates, unchanged."""
    ws = Workspace(docs.sparkSession, "near_dedup")
    rows = near_duplicates(docs, width, percent).groupBy("row_key", "group_key").agg(
        F.count(F.lit(1)).alias("times"), F.max("kept").alias("kept")
    )
    # Of equal keepers, the one of the smallest key stays; texts without words are no group.
    keeper = F.min(F.when(F.col("kept"), F.col("row_key"))).alias("keeper")
    keeper = rows.where(F.col("group_key").isNotNull()).groupBy(F.col("group_key").alias("_group")).agg(keeper)
    rows = rows.join(keeper, F.col("group_key") == F.col("_group"), "left")
    gone = F.coalesce(F.col("row_key") != F.col("keeper"), F.lit(False))
    listed = ws.write(rows.where(gone | (F.col("times") > 1)).select("row_key", gone.alias("gone")), "not_as_they_are")
    key = F.xxhash64(docs["doc_id"], docs["text"])
    _, left = split_by_keys(docs, key, listed.select("row_key"))
    again = listed.where(~F.col("gone")).select("row_key")
    if again.isEmpty():
        return left
    repeated, _ = split_by_keys(docs, key, again)
    return left.union(repeated.withColumn("_again", F.xxhash64("doc_id", "text")).dropDuplicates(["_again"]).drop("_again"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one kept of each."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = near_duplicates(docs, width=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
