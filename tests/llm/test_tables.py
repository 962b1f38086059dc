"""Sharding, mixing, vectors, languages and the pipeline, on rows made up for the tests."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm.common import connected_components
from lakeload.llm.language import identify_languages, train_text_model
from lakeload.llm.mixing import fair_slots, mix_sources
from lakeload.llm.sharding import balanced_shards
from lakeload.llm.vectors import near_duplicate_vectors


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (102, 101), (5, 5), (None, 3), (200, 40), (40, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {100: 100, 101: 100, 102: 100, 40: 40, 200: 40}


@pytest.mark.parametrize("links", [[1] * 47, [1] * 40 + [None] * 30 + [2, 2, 3, 3], [1] * 12 + [None] * 60 + [2, 2, 3, 3, 3], []])
def test_shards_are_even_and_keep_links_together(spark, links):
    rows = spark.createDataFrame([(i, x, "old") for i, x in enumerate(links)], "doc_id long, link long, shard string")
    found = balanced_shards(rows, "link", shards=5).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(links)))
    sizes, slots, groups = Counter(), defaultdict(list), defaultdict(Counter)
    for r in found:
        sizes[r.shard] += 1
        slots[r.shard].append(r.slot)
        groups[r.link][r.shard] += 1
    assert not found or max(sizes.values()) - min(sizes[s] for s in range(5)) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if links.count(1) == 12:  # all groups fit into a shard
        assert all(len(groups[x]) == 1 for x in (1, 2, 3))


def test_full_shards_exchange_rows(spark):
    rows = spark.range(24_000).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 3).alias("link"))
    found = balanced_shards(rows, "link").cache()
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {1000}
    assert found.groupBy("link").agg(F.countDistinct("shard").alias("shards")).where("shards > 1").count() < 80


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.3, "c": 1.1, "d": 0.001},
    {"big": 0.1 ** 0.5} | {f"s{i}": (0.2 / 19) ** 0.5 for i in range(19)},
    {f"s{i}": 1.0 + i % 7 for i in range(1500)},
])
def test_sources_stay_within_one_block_of_exact_weights(weights):
    total, slots = sum(weights.values()), 20_000
    blocks = {name: math.ceil(w / total * slots) + 1 for name, w in weights.items()}
    found = list(fair_slots(blocks, weights))
    assert len(found) == len(set(found)) == sum(blocks.values())
    at = defaultdict(list)
    for slot, (name, block) in enumerate(found[:slots]):
        assert block == len(at[name])
        at[name].append(slot)
    # A source's distance from its weight is largest just before and just after one of its blocks.
    until = min(n / weights[name] for name, n in blocks.items()) * total
    for name, taken in at.items():
        for k, slot in enumerate(taken):
            if slot + 1 <= until:
                assert k - slot * weights[name] / total > -1 and k + 1 - (slot + 1) * weights[name] / total < 1


def test_sources_share_the_weight_of_one_that_is_used_up():
    found = [name for name, _ in fair_slots({"a": 10, "b": 60, "c": 30}, {"a": 2.0, "b": 2.0, "c": 1.0})]
    for t in range(101):
        a = min(10, t * 0.4)
        b = a if t <= 25 else 10 + (t - 25) * 2 / 3
        assert abs(found[:t].count("a") - a) < 1 and abs(found[:t].count("b") - b) < 1


def test_mix_keeps_all_rows_and_weights(spark):
    sources = ["big"] * 700 + ["small"] * 90 + [None] * 40
    rows = spark.createDataFrame([(i, s, 1) for i, s in enumerate(sources)], "doc_id long, source string, rank int")
    weights = {"big": 0.5, "small": 0.3, "": 0.2}
    found = mix_sources(rows, weights, block_rows=4, units=10).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(sources)))
    assert len({(r.slot, r.place) for r in found}) == len(found)
    blocks = {r.slot: r.source for r in found}
    for t in range(1, 50):
        for name, weight in weights.items():
            assert abs(sum(blocks[s] == name for s in range(t)) - t * weight) < 1
    with pytest.raises(ValueError, match="no weight"):
        mix_sources(rows, {"big": 1.0})
    assert mix_sources(rows.limit(0)).collect() == []


def test_near_duplicate_vectors(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(6, 12))
    vectors = [(centres[i % 6] + pick.normal(size=12) * 0.25).tolist() for i in range(300)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12]
    table = [(i, v, None if i == 7 else i % 2, 0) for i, v in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int, n int"), block_rows=32).collect()
    good = [(i, np.array(v, np.float32).astype(float), x) for i, v, x, _ in table if x is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    root, links = {i: i for i, *_ in table}, Counter()
    for i, a, x in good:
        for j, b, y in good:
            if i < j and x == y and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links.update((i, j))
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    assert {tuple(r) for r in found} == {(i, links[i], root[i], root[i] == i) for i in root}
    assert sum(links.values()) > 100
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(empty).collect() == []


def test_languages_by_text_markup_and_host(spark):
    phrases = {"en": "the house and the garden of this town", "de": "das haus und der garten dieser stadt", "fr": "la maison et le jardin de cette ville"}
    rows = [(f"{i}{x}", f"{p} {i}", x if i % 10 else "en", f"www.{x}.example.{x}") for x, p in phrases.items() for i in range(40)]
    odd = [("blank", None, None, None), ("short", "a", "de", "www.de.example.de"), ("signs", "123 %%% ...", "en", ""), ("host", "le la", None, "new.fr.example.fr")]
    table = spark.createDataFrame(rows + odd, "key string, body string, code string, site string")
    model = train_text_model(table, "body", "code")
    found = {r.id: r for r in identify_languages(table, model, "key", "body", "code", "site").collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[key].language == key[-2:] for key, *_ in rows)
    assert found["blank"].language == found["signs"].language == "und" and found["signs"].probability == 0
    assert found["short"].language == "de" and found["host"].language == "fr"
    assert identify_languages(table.limit(0), model, "key", "body").collect() == []


def test_every_declared_language_is_learnt(spark):
    pick = np.random.default_rng(8)
    codes = [a + b + c for a in "abcdefg" for b in "hijklmn" for c in "opqrst"]
    words = {x: ["".join(pick.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(8)] for x in codes}
    rows = [(f"{x}{i}", " ".join(pick.permutation(words[x] * 4)), x if i else None) for x in codes for i in range(4)]
    table = spark.createDataFrame(rows, "key string, body string, code string")
    found = identify_languages(table, train_text_model(table, "body", "code"), "key", "body", "code").collect()
    assert len(codes) > 200 and {r.id: r.language for r in found} == {key: key[:3] for key, *_ in rows}
