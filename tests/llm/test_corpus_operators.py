"""Corpus operators against plain versions on small tables, odd rows included.

All texts, personal data and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import decontaminate, language, mixing, near_dedup, personal_data, quality, repeats, secrets, sharding, toxicity
from strata.sources.workspace import work_root

ODD = [None, "", " \n\t ", "x", "1" * 3000, "ab " * 700, "é" * 200, "same text for two rows " * 8, "same text for two rows " * 8]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    base = sentence(rng, 120)
    out = list(ODD)
    for edits in (0, 0, 1, 2, 3, 5, 9, 20, 40):
        copy = list(base)
        for i in rng.sample(range(len(copy)), edits):
            copy[i] = "changed" + str(rng.randint(0, 99))
        out.append(" ".join(copy))
    return out + [" ".join(sentence(rng, rng.randint(1, 200))) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_differ_by_one_row_and_hold_each_source_alike(docs, empty, texts):
    rows = sharding.interleave(docs.select("doc_id", "source"), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for shard in range(5):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own))) and len(own) in (len(texts) // 5, len(texts) // 5 + 1)
        assert 2 <= sum(r.source == "a" for r in rows if r.shard == shard) <= 4
    assert sharding.interleave(empty.select("doc_id", "source")).count() == 0
    whole = sharding.shard_documents(docs.union(docs.limit(3)))
    assert whole.count() == len(texts) + 3 and set(docs.columns) < set(whole.columns)


def test_targets_share_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 400), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 2250 words: a is limited to 200, c to 800, and b takes the rest.
    assert got == pytest.approx({"a": 200, "c": 800, "b": 1250, None: 0})


def test_mix_comes_near_its_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own)
        assert all(0 <= r["copies"] <= 2 for r in own)
    assert mixing.mix_sources(empty).count() == 0


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, texts, width, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()})
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width, percent).collect()}
    assert [got[i].component_id for i in range(len(sets))] == label
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_near_duplicates_of_nothing(empty):
    assert near_dedup.without_near_duplicates(empty).count() == 0


def test_near_duplicates_refuse_a_share_that_they_cannot_find(docs):
    with pytest.raises(ValueError, match="80"):
        near_dedup.near_duplicates(docs, percent=79)


def test_repeats_go_to_the_byte(docs, empty, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[i] = (len(data), int(gone.sum()), hashlib.sha256(left).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_within_texts_of_one_anchor():
    rng = np.random.default_rng(2)
    width, n = repeats.LENGTH + 40, 60
    columns = np.repeat(rng.integers(97, 123, (width, 1)), n, axis=1).astype(np.uint8)
    columns[rng.random((width, n)) < 0.01] = 65
    rank = rng.permutation(n) // 2  # made up: each rank is given twice
    got = repeats.seen_before(columns, rank)
    for at in range(width - repeats.LENGTH + 1):
        strings = [columns[at : at + repeats.LENGTH, i].tobytes() for i in range(n)]
        assert got[at].tolist() == [any(rank[j] < rank[i] and strings[j] == strings[i] for j in range(n)) for i in range(n)]


def test_finding_repeats_keeps_no_table_but_the_result(spark, docs):
    root = Path(work_root(spark).removeprefix("file:"), "strata")
    before = set(root.glob("repeats-*"))
    repeats.remove_repeats(docs).count()
    (folder,) = set(root.glob("repeats-*")) - before
    assert [x.name for x in folder.iterdir()] == ["documents"]


def test_benchmark_passages_with_replaced_words_are_found(spark, docs, empty):
    rng = random.Random(9)
    item = sentence(rng, 30)
    changed = [w if i % 11 != 5 else "other" for i, w in enumerate(item)]
    held = [(900, "Before. " + " ".join(item).upper() + "! after"), (901, " ".join(sentence(rng, 40) + changed)), (902, " ".join(item[:8]))]
    more = spark.createDataFrame([(i, t, None, None, None) for i, t in held], SCHEMA)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    found = decontaminate.benchmark_matches(docs.union(more), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(900, 7), (901, 7)]
    assert decontaminate.without_benchmark(docs.union(more), benchmark).count() == docs.count() + 1
    assert decontaminate.benchmark_matches(empty, benchmark).count() == 0


def test_benchmark_items_are_found_wherever_words_are_replaced(spark):
    rng = random.Random(5)
    rows, items = [], []
    for n in range(1, 15):
        item = [f"item{n}word{i}" for i in range(n)]
        items.append((n, " ".join(item)))
        allowed = min(n, 13) - math.ceil(0.8 * min(n, 13))
        for gone in itertools.combinations(range(n), allowed):
            changed = ["other" if i in gone else w for i, w in enumerate(item)]
            rows.append((len(rows), " ".join(sentence(rng, 3) + changed + sentence(rng, 3)), n))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item long")
    found = decontaminate.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word) for r in found) == [(i, n, 3) for i, _, n in rows]


def test_benchmark_items_without_an_id_are_found(spark):
    rng = random.Random(6)
    held = [" ".join(sentence(rng, 20)) for _ in range(2)]
    docs = spark.createDataFrame([(1, held[0]), (2, " ".join(held)), (3, "other words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, held[0]), (None, held[1])], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs, benchmark).collect()) == [(1, None), (2, None), (2, None)]
    assert [r.doc_id for r in decontaminate.without_benchmark(docs, benchmark).collect()] == [3]


def test_language_network_learns_and_marks_texts_without_letters(spark, empty):
    rng = random.Random(2)
    words = {"en": "the and with thing other would".split(), "fr": "le les avec été où après".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang, None, None) for i in range(240) for lang in [("en", "fr")[i % 2]]]
    table = spark.createDataFrame(rows, SCHEMA)
    net = language.fit_languages(table)
    got = language.identify_languages(table, net).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.98 * len(got)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, net).collect()} == {("und", 0.0)}
    assert language.in_known_language(empty).count() == 0


def test_quality_counts(docs, texts):
    model = quality.Model(np.zeros(0, np.uint64), np.zeros(1))
    for r in quality.assess(docs, model).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_segments_are_the_maximal_ones():
    def plain(weights):
        sums = np.r_[0, np.cumsum(weights)]
        best = max(((sums[j] - sums[i], i, j) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, i, j = best
        return plain(weights[:i]) + [(i, j)] + [(j + a, j + b) for a, b in plain(weights[j:])]

    rng = np.random.default_rng(1)
    for _ in range(100):
        weights = rng.normal(-0.3, 1, rng.integers(0, 20))
        assert [s[:2] for s in toxicity.maximal_segments(weights)] == plain(weights)


def test_toxicity_learns_from_labels(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, " ".join(sentence(rng, 60) + ["nasty", "rotten"] * (i % 2))) for i in range(400)]
    table = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    got = toxicity.score_toxicity(table, model).collect()
    assert sum((r.score >= toxicity.TOXIC) == (r.doc_id % 2 == 1) for r in got) >= 390
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    assert toxicity.fit_toxicity(empty, labels) is None


def test_personal_data_and_secrets_equal_plain_patterns(spark):
    texts = [
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (555) 123-4567 é +12",
        "token: secret=abcdef password = 'xx' ApiKey=123456", "AKIA" + "A" * 16 + " " + "f" * 23 + " " + "0" * 24,
        "user: bob https://host.example/a password=abcdef123", "user: bob alone", None, "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data.find_personal_data(table).collect()}
    assert found[0] == [("email", 0, 5), ("email", 5, 11), ("ip", 12, 19), ("ip", 20, 27)]
    assert found[1] == [("card", 0, 19)] and found[2] == [("phone", 0, 17)] and found[7] == found[8] == []
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(table).collect()}
    assert spans[3] == [("assign", 0, 20), ("assign", 37, 50)]
    assert spans[4] == [("access", 0, 20), ("hex", 45, 69)]
    assert [s[0] for s in spans[5]] == ["account", "endpoint", "assign"] and spans[6] == []


def test_personal_data_without_its_sign_is_learned_from_checked_spans(spark):
    rng = random.Random(8)  # addresses and numbers are made up
    name, number = lambda: "".join(rng.choices("abcdefgh", k=6)), lambda n: "".join(rng.choices("123456789", k=n))
    phone = lambda: f"1 ({number(3)}) 555-{number(4)}"
    texts = []
    for _ in range(300):
        texts += [f"write to {name()}@{name()}.org today", f"so +{phone()} it is", f"host 10.{number(2)}.1{number(1)}.{number(2)} is up", f"look at {name()}. Then go", f"part {number(20)} is out"]
    hidden = ["write to someone [at] hosting [dot] org today", f"so {phone()} it is", "look [at] this. Then go", f"part {number(20)} is out"]
    table = spark.createDataFrame(list(enumerate(hidden + texts)), "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert [spans[i] for i in range(4)] == [[("email", 9, 39)], [("phone", 3, 19)], [], []]


def test_a_secret_and_its_account_or_endpoint_are_enough(spark):
    key = "Zq7" * 10  # made up, as are the names and addresses
    texts = [f"user: bob {key}", f"https://host.example/a {key}", "user: bob https://host.example/a", f"https://host.example/{key}", key, f"user: bob {'x ' * 300}{key}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in secrets.find_secrets(table).collect()}
    assert spans == {0: ["account", "key"], 1: ["endpoint", "key"], 2: [], 3: [], 4: [], 5: []}


def test_prediction_does_not_depend_on_how_texts_are_batched():
    net = language.train(np.full((8, language.PIECE), 97, np.uint8), np.arange(8) % 2, ["a", "b"], epochs=1)
    column = pa.array(["abc " * 40, None, "", "xyz"])
    whole, parts = language.predict(net, column)[1], [language.predict(net, column.slice(i, 1))[1][0] for i in range(4)]
    assert whole == pytest.approx(parts, abs=1e-5)
