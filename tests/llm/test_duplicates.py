"""Repeated passages, near duplicates and vector neighbours against brute force, on made-up texts."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tradelens.llm import shingle_join
from tradelens.llm.components import spanning_links
from tradelens.llm.repeated_text import remove_repeats
from tradelens.llm.shingle_join import keep_one_of_each, near_duplicates
from tradelens.llm.vector_neighbors import linked_vectors

DOCS = "doc_id long, text string, windows string, size int"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


def corpus() -> list:
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdefgé") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    some = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = [some(rnd.randint(10, 60)) for _ in range(8)]
    texts = [None, "", " ", "One two", "one  two", "a" * 300, "ab " * 80]
    texts += [" ".join(rnd.choice(shared) if rnd.random() < 0.4 else some(rnd.randint(1, 60)) for _ in range(rnd.randint(1, 6))) for _ in range(70)]
    for _ in range(40):
        copy = rnd.choice(texts[7:40]).split()
        for _ in range(rnd.randint(0, 2)):
            copy[rnd.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize(("length", "unit"), [(37, "bytes"), (100, "bytes"), (20, "words")])
def test_repeats_match_a_count_of_all_windows(spark, length, unit):
    texts = corpus()
    items = [(t or "").encode() if unit == "bytes" else tuple((t or "").split()) for t in texts]
    seen = Counter(s[i : i + length] for s in items for i in range(len(s) - length + 1))
    expected = []
    for s in items:
        covered = np.zeros(len(s), bool)
        for i in range(len(s) - length + 1):
            if seen[s[i : i + length]] > 1:
                covered[i : i + length] = True
        expected.append(int((~covered).sum()))
    rows = remove_repeats(table(spark, texts), length, unit).orderBy("doc_id").collect()
    if unit == "bytes":
        assert [r["repeats"]["n_bytes"] - r["repeats"]["n_removed"] for r in rows] == expected
    else:
        assert [len((r["repeats"]["kept_text"] or "").split()) for r in rows] == expected


def long_corpus() -> list:
    """Long texts that hold some of a few common passages, and changed copies of them."""
    rnd = random.Random(8)
    some = lambda n: " ".join(str(rnd.randrange(10**6)) for _ in range(n))
    shared = [some(80) for _ in range(4)]
    texts = [" ".join([some(rnd.randint(20, 400)), *rnd.sample(shared, rnd.randint(1, 4)), some(30)]) for _ in range(40)]
    for _ in range(60):
        copy = rnd.choice(texts[:40]).split()
        for _ in range(rnd.randint(1, len(copy) // 40)):
            copy[rnd.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("corpus", [corpus, long_corpus])
@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, size, percent, corpus):
    texts = corpus()
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(table(spark, texts), size, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), g) for s, g in zip(sets, group)]


def test_a_set_holds_each_run_of_words_once_in_order():
    text = "to be or Not to be or not to be"
    hashes = shingle_join.shingle_set(text, 2)
    assert len(hashes) == 4 and (hashes[1:] > hashes[:-1]).all()  # to be, be or, or not, not to
    assert (hashes == shingle_join.shingle_set("be or not to be or", 2)).all()
    assert len(shingle_join.shingle_set("be", 2)) == 1
    assert not len(shingle_join.shingle_set(" ", 2)) and not len(shingle_join.shingle_set(None, 2))


def test_many_short_texts_meet_in_small_blocks(spark, monkeypatch):
    compare = shingle_join.alike

    def bounded(sets, percent):
        assert len(sets) < 3000, "a task compares too many texts at once"
        return compare(sets, percent)

    monkeypatch.setattr(shingle_join, "alike", bounded)
    line = "all of these lines say the same thing but for their last word {}"
    groups = near_duplicates(table(spark, [line.format(i) for i in range(5000)])).select("component_id").distinct()
    assert [r["component_id"] for r in groups.collect()] == [0]


def test_pairs_are_compared_without_data_frames(spark, monkeypatch):
    monkeypatch.setattr(GroupedData, "applyInPandas", None)
    line = " ".join(str(i) for i in range(60))
    docs = table(spark, [line, f"{line} more", None, "", "g h"])
    got = near_duplicates(docs.union(docs)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == [(i, g) for i, g in enumerate([0, 0, 2, 3, 4]) for _ in range(2)]


def test_one_of_each_group_stays_once(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", None, "", "g h"])
    assert sorted(r["doc_id"] for r in keep_one_of_each(docs.union(docs)).collect()) == [0, 2, 3, 4]


def test_vector_links_match_all_cosines(spark):
    rnd = np.random.default_rng(3)
    points = rnd.normal(size=(300, 16))
    points[100:200] = points[:100] + rnd.normal(size=(100, 16)) * 0.3
    points[200:220] = points[0]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [None, [0.0] * 16, [1.0, float("nan")] * 8, [None] * 16, [float("inf")] * 16]
    rows = [(i, v) for i, v in enumerate([*points.tolist(), *odd])]
    got = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    found = np.array([r["n_links"] for r in got])
    assert (found[:300] <= linked).all() and found[:300].sum() >= 0.9 * linked.sum()
    assert not found[300:].any() and all(r["kept"] for r in got[300:])
    assert got[200]["component_id"] == 0


def test_vectors_in_a_narrow_cone_link(spark):
    rnd = np.random.default_rng(4)
    points = rnd.normal(size=16) + rnd.normal(size=(80, 16)) * 0.2
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert (unit @ unit.T).min() > 0.8 and linked.any()
    got = linked_vectors(spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>"))
    assert [r["n_links"] for r in got.orderBy("vec_id").collect()] == linked.tolist()


def test_empty_tables(spark):
    none = table(spark, []).limit(0)
    assert remove_repeats(none).count() == near_duplicates(none).count() == 0
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_a_block_of_many_texts_needs_little_memory():
    sets = [np.arange(i // 2 * 3, i // 2 * 3 + 20, dtype=np.uint64) for i in range(2 * shingle_join.BLOCK_NODES)]
    tracemalloc.start()
    links = spanning_links(shingle_join.alike(sets, 80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links == [(i + 1, i) for i in range(0, len(sets), 2)]
    assert peak < 80e6
