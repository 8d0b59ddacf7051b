"""The corpus jobs over a folder of tables, each ``job(spark, tables_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.benchmark_leaks import find_leaks
from tradelens.llm.fill_in_middle import fill_in_middle, restored
from tradelens.llm.licenses import find_licenses
from tradelens.llm.mixing import mixed_sizes
from tradelens.llm.quality import fit_quality, with_quality
from tradelens.llm.ranked_search import ranked_documents
from tradelens.llm.repeated_text import remove_repeats
from tradelens.llm.shingle_join import near_duplicates
from tradelens.llm.toxicity import toxicity_scores
from tradelens.llm.vector_neighbors import linked_vectors
from tradelens.llm.web_archives import page_of, read_archives, write_archives
from tradelens.storage import job_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mixed_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixed_sizes(_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document."""
    found = find_licenses(_table(spark, tables_dir, "documents"))
    return found.drop("expressions")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that stand elsewhere too, with the rest and its digest."""
    cut = remove_repeats(_table(spark, tables_dir, "documents"), into="__cut")
    return cut.select("doc_id", *[f"__cut.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with at least 85 % of their four-word shingles in common, by group."""
    return near_duplicates(_table(spark, tables_dir, "documents"), size=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95 to others, by group."""
    return linked_vectors(_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, and whether a corpus should keep it."""
    docs = _table(spark, tables_dir, "documents")
    scored = with_quality(docs, fit_quality(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document is cut for fill-in-the-middle training, with digests of the new
    text and of the one restored from it."""
    made = fill_in_middle(_table(spark, tables_dir, "documents"), into="__fim")
    whole = restored(F.col("__fim.output"), F.col("__fim.form"))
    return made.select(
        "doc_id",
        "__fim.n",
        "__fim.form",
        F.col("__fim.prefix_units").alias("prefix_chars"),
        F.col("__fim.middle_units").alias("middle_chars"),
        F.sha2("__fim.output", 256).alias("output_sha256"),
        F.sha2(whole, 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives; return what the archives say about each."""
    archives = write_archives(_table(spark, tables_dir, "pages"), job_folder(spark, "web_archives"))
    return read_archives(archives).where("last").select(
        page_of("record_id").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
