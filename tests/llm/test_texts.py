"""Licences, pages, quality, toxicity, token files, benchmark leaks and mixing, on made-up texts."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tradelens.llm.benchmark_leaks import drop_leaked, find_leaks
from tradelens.llm.licenses import find_licenses, is_free, to_postfix
from tradelens.llm.mixing import mix_sources, mixed_sizes
from tradelens.llm.quality import keep_good
from tradelens.llm.store import likely_among
from tradelens.llm.token_counts import document_lengths
from tradelens.llm.toxicity import Lexicon, fit_toxicity, toxicity_scores

DOCS = "doc_id long, text string, source string, n int, score double"
WORDS = ["river", "stone", "light", "under", "green", "window", "paper", "music", "garden", "winter", "letter", "road"]


def prose(rnd: random.Random, n: int) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(n)).capitalize() + "."


def documents(spark, texts, source="a"):
    return spark.createDataFrame([(i, t, source, 1, 0.5) for i, t in enumerate(texts)], DOCS)


def test_licence_places_and_expressions(spark):
    texts = [None, "", "MIT License, mit-license. Apache License", "SPDX-License-Identifier: (MIT OR GPL-2.0) AND BSD-3-Clause\nx"]
    rows = find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows[:3]] == [
        (0, 0, None, None, ""),
        (0, 0, None, None, ""),
        (6, 3, 0, 4, "apache,mit"),
    ]
    assert rows[3]["labels"] == "bsd-3-clause,gpl-2.0,mit" and rows[3]["free"]
    assert to_postfix("MIT OR GPL-2.0 WITH x AND ISC") == ["mit", "gpl-2.0", "x", "with", "isc", "and", "or"]
    assert to_postfix("MIT OR") == to_postfix("(MIT") == [] and not is_free(to_postfix("MIT AND GPL-3.0"))


def test_quality_keeps_clean_texts(spark):
    rnd = random.Random(1)
    clean = [prose(rnd, rnd.randint(5, 80)) for _ in range(600)]
    noisy = [" ".join(w + "***" for w in prose(rnd, 40).split()) for _ in range(60)] + ["word " * n for n in range(20, 80)]
    kept = {r["doc_id"] for r in keep_good(documents(spark, [*clean, *noisy])).collect()}
    assert set(range(600)) <= kept and len(kept) <= 606


def test_toxicity_on_held_out_texts(spark):
    rnd = random.Random(2)
    texts = [prose(rnd, 30) + (" you blockhead" if i % 4 == 0 else "") for i in range(300)] + [None, "", "a blockhaed no, a blokhead yes"]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows = toxicity_scores(documents(spark, texts), labels).orderBy("doc_id").collect()
    assert all(r["predicted"] == int(i % 4 == 0) for i, r in enumerate(rows[:300]))
    assert [r["predicted"] for r in rows[300:]] == [0, 0, 1]
    assert {r["predicted"] for r in toxicity_scores(documents(spark, texts), labels.limit(0)).collect()} == {0}


def test_few_rows_without_a_match_reach_a_join(spark):
    keys = spark.range(0, 60_000, 3).select(F.col("id").cast("int").alias("key"))
    kept = {r["id"] for r in likely_among(spark.range(60_000), "id", keys).collect()}
    assert set(range(0, 60_000, 3)) <= kept and len(kept) < 26_000
    assert likely_among(spark.range(9), "id", keys.limit(0)).count() == 0


def test_every_label_is_learned_from(spark):
    # Made up for the test: a rare insult in 8 of 24,000 labelled texts, 4 of them with another one.
    rare = set(range(0, 24_000, 3000))
    texts = [f"words {i}" + " blockhead" * (i % 100 == 1 or i % 6000 == 0) + " knucklehead" * (i in rare) for i in range(24_000)]
    docs = documents(spark, [*texts, "a knucklehead", "a blockhead", "a word"])
    labels = spark.createDataFrame([(i, int("head" in t)) for i, t in enumerate(texts)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert list(model.score(pd.Series(["a knucklehead", "a blockhead", "a word"])) >= 0.5) == [True, True, False]


def test_lexicon_allows_one_slip_and_discounts_quotes():
    lexicon = Lexicon.of(["blockhead", "oaf", "knav*"])
    found = lexicon.evidence(["blockhead", "blokhead blockheads", "off oaf", "knavish", 'he said "you oaf" then', ""])[:, 0]
    assert np.allclose(found, [1, 1.4, 1, 1, 0.3, 0])


def test_ordinary_words_are_no_misspelled_terms(spark):
    rnd = random.Random(7)
    # Made up for the test: insults, ordinary words one letter away from them, and misspelled insults.
    ends = {0: " you loser", 1: " a lower crown", 2: " you clown", 3: ""}
    texts = [prose(rnd, 30) + ends[i % 4] for i in range(400)] + ["the lower one", "a crown", "what a lsoer", "such a vlown"]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(400)], "doc_id long, toxic int")
    rows = toxicity_scores(documents(spark, texts), labels).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows] == [1, 0] * 200 + [0, 0, 1, 1]


@pytest.mark.parametrize("block", [16, 1 << 20])
def test_document_lengths_across_blocks(spark, scratch_dir, block):
    rnd = np.random.default_rng(1)
    expected = []
    for k, (n, share) in enumerate([(500, 0.1), (7, 1.0), (0, 0), (900, 0.002), (64, 0)]):
        ids = (rnd.integers(1, 9, n) * (rnd.random(n) >= share)).astype("<u2")
        ids.tofile(f"{scratch_dir}/{k}.bin")
        stops = [-1, *np.flatnonzero(ids == 0).tolist()]
        expected += [b - a - 1 for a, b in zip(stops, stops[1:])] + ([n - stops[-1] - 1] if stops[-1] < n - 1 else [])
    got = document_lengths(spark, f"file://{scratch_dir}", separator=0, block_bytes=block).collect()
    assert sorted(r["n_tokens"] for r in got) == sorted(expected)


def test_leaks_with_other_numbers(spark):
    item = "A farmer sells 12 apples and 7 pears at the market each day for 3 euros and walks home"
    inside = lambda t: f"Words before it. {t}. Words behind it"
    texts = [inside(item), inside(item.replace("12", "40").replace("7", "9")), "A farmer sells nothing at all", None, "", inside(item)]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, bench).collect()) == [(0, 1), (1, 1), (5, 1)]
    assert sorted(r["doc_id"] for r in drop_leaked(docs, bench).collect()) == [2, 3, 4]
    assert drop_leaked(docs, bench.limit(0)).count() == 6


def test_leaks_of_short_and_dense_items(spark):
    items = [
        "Who wrote Hamlet",
        "What is 12 plus 7 minus 3 plus 4 minus 9",
        "Add 3 g and 4 kg and 5 mg then tell us how heavy it all is",
        "the quick fox jumps over that lazy brown dog again",
        "why do cats purr when they sleep",
        "how many legs does a spider really have",
    ]
    part = " ".join(items[3].split()[1:9])
    texts = [f"{'so ' * n}and, {t}. Then more words follow" for n in range(4) for t in [*items[:3], part, *items[4:]]]
    texts += [f"{'so ' * n}and {items[2].replace('3', '8')} then more" for n in range(4)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in find_leaks(documents(spark, texts), bench).collect())
    assert got == [(i, i % 6) for i in range(24)] + [(i, 2) for i in range(24, 28)]


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(3)
    rows = [(i, prose(rnd, rnd.randint(1, 40)), s, 1, 0.5) for i, s in enumerate(rnd.choices(["a", "b", "c", None], [9, 1, 5, 5], k=4000))]
    docs = spark.createDataFrame([*rows, (9999, None, "empty", 1, 0.5)], DOCS)
    got = mixed_sizes(docs).toPandas()
    assert (got["taken"] <= 2 * got["size"]).all()
    by_source = got.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert np.allclose(by_source["taken"], by_source["target"], rtol=0.1)
    assert np.isclose(by_source["target"].sum(), 1.5 * got["size"].sum())
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.toPandas()["text"].str.split().str.len().sum() == got["taken"].sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_one_word_items_drop_no_document(spark):
    docs = documents(spark, ["Yes, it is so.", "The river ran under nine stone bridges before noon today."])
    items = spark.createDataFrame([(1, "Yes"), (2, "The river ran under nine stone bridges before noon today.")], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()) == [(0, 1), (1, 2)]
    assert [r["doc_id"] for r in drop_leaked(docs, items).collect()] == [0]


def test_a_lexicon_holds_any_number_of_letters():
    terms = ["".join(chr(0x4E00 + 3 * i + k) for k in range(3)) for i in range(300)]
    assert (Lexicon.of(terms).evidence(terms)[:, 0] > 0).all()
