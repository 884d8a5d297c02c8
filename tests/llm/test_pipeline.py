"""The corpus pipeline from end to end; texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from strata.llm import near_dedup, sharding

WORDS = {"en": "the and with thing other would some there people after".split(), "fr": "le les avec été où après être dans pour une".split()}


def texts(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice("aeiou") * rng.randint(0, 3) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    rows = []
    for i in range(160):
        lang = ("en", "fr")[i % 2]
        rows.append([i, texts(rng, lang, 60), lang, ("a", "b", None)[i % 3], 0.5, "t", 7, None])
    copied = rows[4][1].split()
    copied[30] = "changed"
    passage = texts(rng, "en", 25)
    rows += [
        [200, " ".join(copied), "en", "a", 0.5, "t", 7, None], [201, texts(rng, "en", 30) + " " + passage, "en", "b", 0.5, "t", 7, None],
        [202, None, None, None, None, None, None, None], [203, "", "en", "a", 0.5, "t", 7, None], [204, "12 34 !", None, "a", 0.5, "t", 7, None], rows[8],
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, score double, target string, size int, row_no long"
    spark.createDataFrame([tuple(r) for r in rows], schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_all_stages_take_effect_and_columns_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    done = corpus_pipeline.run(spark, folder)
    assert done.columns == [*docs.columns, "shard", "slot"]
    before = {r.doc_id: tuple(r) for r in docs.collect()}
    found = done.collect()
    ids = {r.doc_id for r in found}
    assert all(tuple(r)[:-2] == before[r.doc_id] for r in found)
    assert not ids & {200, 201, 202, 203, 204} and len(ids) > 100
    most = max(sum(r.doc_id == i for r in found) for i in ids)
    assert most == 2
    sizes = [sum(r.shard == s for r in found) for s in range(sharding.SHARDS)]
    assert max(sizes) - min(sizes) <= 1
    assert len({(r.shard, r.slot) for r in found}) == len(found)


def test_an_empty_table_passes_all_stages(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_chains_of_edits_are_one_group(spark):
    """Each text differs from the next by a few words, so that only neighbours are alike, beside a crowd around one text."""
    rng = random.Random(7)
    words = [f"w{rng.randint(0, 10**9)}" for _ in range(200)]
    rows = []
    for i in range(60):
        rows.append((i, " ".join(words)))
        for _ in range(3):
            words[rng.randrange(200)] = f"w{rng.randint(0, 10**9)}"
    crowd = [f"c{rng.randint(0, 10**9)}" for _ in range(200)]
    for i in range(100, 180):
        own = list(crowd)
        for k in rng.sample(range(200), 5):
            own[k] = f"c{rng.randint(0, 10**9)}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(t.split()[i : i + 3]) for i in range(198)} for _, t in rows]
    label = {d: d for d, _ in rows}
    changed = True
    while changed:
        changed = False
        for (a, _), x in zip(rows, sets, strict=True):
            for (b, _), y in zip(rows, sets, strict=True):
                if label[a] < label[b] and 100 * len(x & y) >= 85 * len(x | y):
                    label[b], changed = label[a], True
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == label


def test_edited_copies_are_not_paired_with_each_other(spark, monkeypatch):
    """Copies with too many edits to be like their origin, and a second crowd of copies around one of them."""
    rng = random.Random(3)

    def edited(words: list[str], edits: int) -> list[str]:
        own = list(words)
        for k in rng.sample(range(len(own)), edits):
            own[k] = f"w{rng.randint(0, 10**9)}"
        return own

    origin = [f"w{rng.randint(0, 10**9)}" for _ in range(150)]
    other = edited(origin, 6)
    texts = [edited(origin, 1) for _ in range(90)] + [edited(origin, 6) for _ in range(90)] + [edited(other, 1) for _ in range(60)]
    sets = [{tuple(t[i : i + 5]) for i in range(146)} for t in texts]
    label = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    for _ in range(5):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])

    paired, write = [], near_dedup.Workspace.write

    def counted(self, df, table, *rest):
        stored = write(self, df, table, *rest)
        if table == "pairs_between_groups":
            paired.append(stored.count())
        return stored

    monkeypatch.setattr(near_dedup.Workspace, "write", counted)
    found = near_dedup.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(label))
    assert len(paired) == 1 and paired[0] <= len(texts)
