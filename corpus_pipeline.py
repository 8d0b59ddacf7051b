"""From raw documents to a training mix: filter, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.benchmark_leaks import drop_leaked
from tradelens.llm.mixing import mix_sources
from tradelens.llm.quality import keep_good
from tradelens.llm.repeated_text import remove_repeats
from tradelens.llm.shingle_join import keep_one_of_each
from tradelens.llm.store import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with four fifths of its five-word shingles in common."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages of 50 words and more that stand elsewhere too; documents
    of which nothing is left go."""
    cut = remove_repeats(docs, length=50, unit="words", into="__cut").where("__cut.n_removed = 0 or trim(__cut.kept_text) <> ''")
    changed = F.col("__cut.n_removed") > 0
    new = {
        "text": F.col("__cut.kept_text"),
        "n_chars": F.when(changed, F.length("__cut.kept_text")).otherwise(F.col("n_chars")).cast("long"),
    }
    return cut.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
