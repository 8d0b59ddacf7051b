"""Repairing commodity codes with the classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a code was found, in the order the ways are tried.
LISTED, ZERO, DESCRIPTION, NONE = "listed", "zero", "description", "none"
SUBHEADING_LEVEL = 6


def with_repaired_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """``records`` with ``repaired_code``, ``repaired_category`` and the ``method`` that found them.

    A listed code stays; otherwise lost leading zeros are put back; otherwise the
    description names the code, if exactly one subheading has it (case and outer spaces
    don't count).  Every record stays, with nulls where nothing fits.
    """
    entry = F.struct("comm_code", "category")
    listed = codes.select(F.col("comm_code").alias("_code"), entry.alias("_listed"))
    padded = codes.select(F.col("comm_code").alias("_padded_code"), entry.alias("_padded"))
    described = (
        codes.where((F.col("level") == SUBHEADING_LEVEL) & F.col("description").isNotNull())
        .groupBy(F.lower(F.trim("description")).alias("_description"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min(entry).alias("_described"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    full = F.when(F.length("comm_code") < 6, F.lpad("comm_code", 6, "0"))
    found = F.coalesce("_listed", "_padded", "_described")
    method = (
        F.when(F.col("_listed").isNotNull(), F.lit(LISTED))
        .when(F.col("_padded").isNotNull(), F.lit(ZERO))
        .when(F.col("_described").isNotNull(), F.lit(DESCRIPTION))
        .otherwise(F.lit(NONE))
    )
    return (
        records.join(listed, F.col("comm_code") == F.col("_code"), "left")
        .join(padded, full == F.col("_padded_code"), "left")
        .join(described, F.lower(F.trim("commodity")) == F.col("_description"), "left")
        .select(
            *[records[c] for c in records.columns],
            found["comm_code"].alias("repaired_code"),
            found["category"].alias("repaired_category"),
            method.alias("method"),
        )
    )
