"""Reading the stored trade tables.

Every job takes the folder holding the tables and reads only the Parquet files
it needs, so Spark prunes columns and pushes filters into each scan.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded trade history, one row per loaded record (copies included)."""
    return read_table(spark, tables_dir, "trade_records")


def trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files, one row per text line."""
    return read_table(spark, tables_dir, "trade_lines")


def trade_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections to loaded records."""
    return read_table(spark, tables_dir, "trade_revisions")


def commodity_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commodity classification (chapters, headings, subheadings)."""
    return read_table(spark, tables_dir, "commodity_codes")


def country_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list of reporting countries and areas."""
    return read_table(spark, tables_dir, "country_areas")


def inbox_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of many small delivered files, with the time the loader saw each file."""
    return read_table(spark, tables_dir, "inbox_lines")


def partner_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade between two countries, as each of them reports it."""
    return read_table(spark, tables_dir, "partner_trades")
