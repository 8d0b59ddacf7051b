"""Writing reports and delivered-format files.

Reports are header-less text lines in the ``key<TAB>value`` layouts of the
seven standard reports; a null prints as an empty string.  Trade rows can also
be written back as ``;`` files with one header each, readable by every job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.values import no_nan
from tradelens.schema import FILE_HEADER, TRADE_COLUMNS

# Line layouts of the seven standard reports: "{name}" is a column printed as
# text (empty when null); every other character is written as it stands.
REPORT_LAYOUTS = {
    "Q1": "{country}\t{n_transactions}",
    "Q2": "{year} {flow}\t{n_transactions}",
    "Q3": "{year}\t{avg_usd}",
    "Q4": "{unit} {year} {category}\t{avg_usd}",
    "Q5": "{unit} {year} \t{max_usd} {min_usd} {avg_usd} ",
    "Q6": "{country}\t{avg_usd}",
    "Q7": "{flow}\t Name: {commodity}  Quantity: {n_transactions} ",
}


def layout_line(layout: str) -> Column:
    """One text column built from ``layout`` (see ``REPORT_LAYOUTS``)."""
    parts: list[Column] = []
    pos = 0
    while pos < len(layout):
        start = layout.find("{", pos)
        if start < 0:
            parts.append(F.lit(layout[pos:]))
            break
        if start > pos:
            parts.append(F.lit(layout[pos:start]))
        end = layout.index("}", start)
        parts.append(F.coalesce(F.col(layout[start + 1 : end]).cast("string"), F.lit("")))
        pos = end + 1
    return F.concat(*parts)


def write_report(report: DataFrame, path: str, layout: str, sort_by: list[str], mode: str = "overwrite") -> None:
    """Write ``report`` as text lines in ``layout``, sorted by ``sort_by``.

    By default replaces whatever an earlier run wrote to ``path``; ``mode``
    takes Spark's other save modes (``append``, ``error``, ``ignore``).
    """
    (
        report.orderBy(*sort_by)
        .select(layout_line(layout).alias("value"))
        .write.mode(mode)
        .text(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written report, as column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def semicolon_line(row_cols: tuple[str, ...] = TRADE_COLUMNS) -> Column:
    """The ten trade fields joined by ``;``; null (and NaN) as an empty field.

    A line of the format is one row, so line breaks inside a text become a space."""
    out = []
    for c in row_cols:
        col = F.col(c)
        if c in ("trade_usd", "weight_kg", "quantity"):
            col = no_nan(col)
        out.append(F.coalesce(F.regexp_replace(col.cast("string"), r"[\r\n]+", " "), F.lit("")))
    return F.concat_ws(";", *out)


def write_semicolon_files(rows: DataFrame, path: str) -> None:
    """Write trade rows as ``;`` text files, each starting with the header line.

    The single text column is named after the header so that every output file
    gets it; quoting and space trimming are switched off, so fields are written
    exactly as ``semicolon_line`` builds them.
    """
    (
        rows.select(semicolon_line().alias(FILE_HEADER))
        .write.mode("overwrite")
        .option("header", "true")
        .option("sep", "\u0001")
        .option("quote", "\u0000")
        .option("comment", "\u0002")
        .option("escapeQuotes", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
