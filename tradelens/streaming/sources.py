"""Streams of delivered files.

Delivered files land in a folder as they arrive, one landed file per delivered
file, holding its lines as rows (file_name, line_no, line, arrived_at).  The
file source picks up new files in arrival order and remembers in its checkpoint
which ones it has processed, so a restarted query resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.schema import LINE_SCHEMA

# The file source skips files whose modification time is older than this, counted
# back from the newest file it has seen; deliveries can land with old timestamps
# (copies that keep them), so the window is longer than any two timestamps are apart.
MAX_FILE_AGE = "1000000d"

# Delivered files taken into one micro-batch; any value gives the same final
# result, larger ones fewer batches when many files land at once.
FILES_PER_BATCH = 64


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming lines of the files landed in ``landing_dir``."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_dir)
    )


def text_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Streaming lines of raw ``;`` text files landed in ``landing_dir``.

    Each file is read whole so that line numbers are exact, so one delivered
    file must fit in a task's memory (landed Parquet line files have no such
    limit); its arrival time is its modification time.
    """
    raw = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .text(landing_dir, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
            "value",
        )
    )
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    return raw.where(F.length("value") > 0).select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"), "arrived_at"
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "arrived_at")
