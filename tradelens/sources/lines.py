"""Turning delivered text lines into typed trade rows.

A delivered line is parsed the way every report job reads its input: split at
each ``;`` with no quoting, header lines dropped wherever they occur, numbers
read leniently.  ``validate_lines`` applies the stricter load rules that decide
which lines go into the typed table and which are quarantined.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import (
    bad_number_field,
    fields,
    is_header,
    strip_cr,
    typed_fields,
    unreadable_value,
)
from tradelens.schema import PARSED_COLUMNS

# Reasons a delivered line is rejected, checked in this order.
BLANK, SHORT, BAD_NUMBER = "blank", "short", "bad_number"


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """All lines except header lines, unchanged."""
    return lines.where(~is_header(F.col("line")))


def parse_lines(
    lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), strict: bool = False
) -> DataFrame:
    """Typed trade rows from delivered lines, leniently unless ``strict``.

    Header lines are dropped; every other line (blank and repeated ones too)
    gives one row.  Missing fields are null, fields past the tenth ignored.
    """
    split = drop_header_lines(lines).select(*[F.col(c) for c in keep], fields(F.col("line")).alias("_fields"))
    return split.select(*[F.col(c) for c in keep], *typed_fields(F.col("_fields"), strict))


def read_trades(spark: SparkSession, paths: list[str], strict: bool = False) -> DataFrame:
    """Typed trade rows of delivered ``;`` text files; several paths read as one bag."""
    return parse_lines(read_text_lines(spark, paths), keep=(), strict=strict)


def rejection_reason(line: Column, parts: Column | None = None) -> Column:
    """Why a non-header line cannot be loaded, or null when it is good.

    ``parts`` is the line already split into fields, when the caller has it.
    """
    text = strip_cr(line)
    parts = fields(line) if parts is None else parts
    return (
        F.when(F.trim(text) == F.lit(""), F.lit(BLANK))
        .when(F.size(parts) < 10, F.lit(SHORT))
        .when(bad_number_field(parts), F.lit(BAD_NUMBER))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with their typed fields and a rejection ``reason``.

    ``reason`` is null for a line that loads.  Each line is judged once, so a
    line is either loaded or quarantined, never both.
    """
    split = drop_header_lines(lines).select("file_name", "line_no", "line", fields(F.col("line")).alias("_fields"))
    parts = F.col("_fields")
    return split.select(
        "file_name",
        "line_no",
        "line",
        rejection_reason(F.col("line"), parts).alias("reason"),
        *typed_fields(parts),
    )


def refused_files(lines: DataFrame) -> DataFrame:
    """Files with a line the reports can't read: file_name, first bad line_no, its reason,
    and n_bad_lines.  Such a line has fewer than ten fields or a trade value that is no
    number; other unreadable numbers are no reason."""
    parts = fields(F.col("line"))
    reason = (
        F.when(F.trim(strip_cr(F.col("line"))) == F.lit(""), F.lit(BLANK))
        .when(F.size(parts) < 10, F.lit(SHORT))
        .when(unreadable_value(parts), F.lit(BAD_NUMBER))
    )
    bad = drop_header_lines(lines).select("file_name", "line_no", reason.alias("reason")).where("reason is not null")
    first = F.min(F.struct("line_no", "reason")).alias("first")
    return bad.groupBy("file_name").agg(first, F.count(F.lit(1)).alias("n_bad_lines")).select(
        "file_name", "first.line_no", "first.reason", "n_bad_lines"
    )


def good_rows(validated: DataFrame) -> DataFrame:
    """The typed rows of lines that load."""
    return validated.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined(validated: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, text and reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def bad_line_summary(lines: DataFrame) -> DataFrame:
    """Rejected lines counted per file and reason, with the first line number."""
    return (
        quarantined(validate_lines(lines))
        .groupBy("file_name", "reason")
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def read_line_sets(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Several stored sets of delivered lines, parsed and read as one bag.

    ``paths`` maps a label to a folder of line tables; each row carries its label
    in ``source``.  Nothing is deduplicated, and a set listed twice counts twice.
    """
    parts = [
        parse_lines(spark.read.parquet(path)).select(F.lit(label).alias("source"), "*")
        for label, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Delivered ``;`` text files as lines with their file name, split in parallel.

    Large files are split across tasks, so line numbers are not known; use
    ``read_text_files`` where they are needed.
    """
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def read_text_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Delivered ``;`` text files as lines with file name and line number.

    Each file is read whole and split at ``\\n`` so that line numbers are exact
    and a trailing ``\\r`` stays on its line for the parser to remove; one file
    must therefore fit in a task's memory (``read_text_lines`` splits big files
    but gives no line numbers).  The arrival time is the file's modification time.
    """
    raw = (
        spark.read.text(paths, wholetext=True)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
            F.col("value"),
        )
    )
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    return raw.where(F.length("value") > 0).select(
        "file_name",
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
        "arrived_at",
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", "arrived_at")



def file_delivery_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: arrival, header, data and rejected lines, and the
    number of distinct country values it reports."""
    validated = lines.select(
        "file_name",
        "arrived_at",
        is_header(F.col("line")).alias("header"),
        F.when(~is_header(F.col("line")), rejection_reason(F.col("line"))).alias("reason"),
        F.when(~is_header(F.col("line")), F.substring_index(strip_cr(F.col("line")), ";", 1)).alias("country"),
    )
    return validated.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("header"), 1)).alias("n_headers"),
        F.count(F.when(~F.col("header") & F.col("reason").isNull(), 1)).alias("n_good"),
        F.count(F.when(F.col("reason") == F.lit(BLANK), 1)).alias("n_blank"),
        F.count(F.when(F.col("reason") == F.lit(SHORT), 1)).alias("n_short"),
        F.count(F.when(F.col("reason") == F.lit(BAD_NUMBER), 1)).alias("n_bad_number"),
        F.countDistinct("country").alias("n_countries"),
    )
