"""The chained stages, and every text operator on odd tables; all texts are made up."""

import random

import pytest

import corpus_pipeline
from tradelens.llm.fill_in_middle import fill_in_middle
from tradelens.llm.licenses import find_licenses
from tradelens.llm.mixing import mixed_sizes
from tradelens.llm.quality import fit_quality, with_quality
from tradelens.llm.repeated_text import remove_repeats
from tradelens.llm.shingle_join import near_duplicates
from tradelens.llm.toxicity import toxicity_scores

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def some_words(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choice("aeiourstnl") for _ in range(rnd.randint(2, 8))) for _ in range(n)) + "."


def write_tables(spark, folder: str, texts: list) -> None:
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "Nine green boats left the old harbour before the morning bell had rung twice.")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_the_pipeline_keeps_clean_texts_once(spark, scratch_dir):
    rnd = random.Random(2)
    clean = [some_words(rnd, rnd.randint(60, 150)) for _ in range(60)]
    passage = some_words(rnd, 55)
    near = clean[0].replace(" ", " again ", 1)
    leaked = f"{clean[1][:200]} Nine green boats left the old harbour before the morning bell had rung twice. {some_words(rnd, 30)}"
    texts = [*clean, clean[3], clean[3], near, leaked, None, f"{some_words(rnd, 40)} {passage} {some_words(rnd, 9)}", f"{passage} {some_words(rnd, 70)}"]
    write_tables(spark, scratch_dir, texts)
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert mixed.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(60)) <= set(kept) and not {60, 61, 62, 63} & set(kept)
    assert all(passage not in (t or "") for t in kept.values())
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} <= set(kept)


def test_the_pipeline_on_an_empty_table(spark, scratch_dir):
    write_tables(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


@pytest.mark.parametrize(
    "job",
    [
        lambda d: d.join(mixed_sizes(d.select("doc_id", "text", "source")).select("doc_id").distinct(), "doc_id", "left"),
        find_licenses,
        remove_repeats,
        near_duplicates,
        fill_in_middle,
        lambda d: with_quality(d, fit_quality(d)),
        lambda d: toxicity_scores(d, d.select("doc_id", (d["doc_id"] % 2).cast("int").alias("toxic"))),
    ],
    ids=["mix", "licences", "repeats", "near duplicates", "fill in the middle", "quality", "toxicity"],
)
def test_every_row_has_a_result(spark, job):
    """Null ids and texts, repeated rows, a very long text, and columns named like results."""
    rnd = random.Random(7)
    texts = [None, "", " ", "one", some_words(rnd, 80), some_words(rnd, 80), some_words(rnd, 60_000)]
    rows = [(i, t, "s", 1.0, "x", 2) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (None, texts[5], "s", 1.0, "x", 2), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, repeats string, n int")
    assert job(docs).count() == len(rows)
    assert job(docs.limit(0)).count() == 0
