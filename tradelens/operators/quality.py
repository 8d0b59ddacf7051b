"""Data-quality checks over loaded records and their code and country lists.

Name matching works on distinct values: the country column is first reduced to
its distinct values with counts (a small table whatever the row count), and only
those are normalized and compared with the country list.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.names import normal_form
from tradelens.functions.values import no_nan
from tradelens.operators.revisions import dedupe_records
from tradelens.schema import FLOWS, RECORD_COLUMNS, RECORD_SCHEMA, TOTAL_CODE


def unknown_commodity_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Codes in the trade rows the classification does not know, with a repair hint.

    The hint is the code left-padded with zeros to six characters, when that is
    a known code (a lost leading zero).
    """
    known = codes.select("comm_code")
    used = records.where(F.col("comm_code").isNotNull()).groupBy("comm_code").agg(F.count(F.lit(1)).alias("n_rows"))
    unknown = used.join(known, "comm_code", "left_anti")
    padded = F.when(F.length("comm_code") < 6, F.lpad("comm_code", 6, "0")).otherwise(F.col("comm_code"))
    hints = known.select(F.col("comm_code").alias("candidate"))
    return (
        unknown.withColumn("padded", padded)
        .join(hints, F.col("padded") == F.col("candidate"), "left")
        .select("comm_code", "n_rows", "candidate")
    )


def commodity_name_conflicts(records: DataFrame) -> DataFrame:
    """Codes delivered under two or more different descriptions."""
    return (
        records.where(F.col("comm_code").isNotNull() & F.col("commodity").isNotNull())
        .groupBy("comm_code")
        .agg(F.countDistinct("commodity").alias("n_names"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_names") >= 2)
    )


def _country_counts(records: DataFrame) -> DataFrame:
    return records.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))


def _listed_forms(areas: DataFrame) -> DataFrame:
    return areas.select(F.col("country").alias("canonical"), "is_aggregate", normal_form(F.col("country")).alias("form"))


def country_name_variants(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Country values that are not listed but normalize to exactly one listed name."""
    listed = _listed_forms(areas)
    unique_forms = listed.groupBy("form").agg(F.count(F.lit(1)).alias("k"), F.first("canonical").alias("canonical"))
    values = _country_counts(records).join(areas.select("country"), "country", "left_anti")
    return (
        values.withColumn("form", normal_form(F.col("country")))
        .join(unique_forms.where(F.col("k") == 1), "form")
        .select("country", "canonical", "n_rows")
    )


def unmatched_country_names(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Country values whose normal form matches no listed name."""
    forms = _listed_forms(areas).select("form").distinct()
    return (
        _country_counts(records)
        .withColumn("form", normal_form(F.col("country")))
        .join(forms, "form", "left_anti")
        .select("country", "n_rows")
    )


def total_row_reconciliation(records: DataFrame) -> DataFrame:
    """Each reported all-commodities total against the sum of its detail records."""
    is_total = F.col("comm_code").eqNullSafe(F.lit(TOTAL_CODE))
    v = no_nan(F.col("trade_usd"))
    agg = (
        dedupe_records(records, "country", "year", "flow", "comm_code", "trade_usd")
        .groupBy("country", "year", "flow")
        .agg(
            F.count(F.when(is_total, 1)).alias("n_total"),
            F.sum(F.when(is_total, v)).alias("total_usd"),
            F.coalesce(F.sum(F.when(~is_total, v)), F.lit(0.0)).alias("detail_usd"),
            F.count(F.when(~is_total, 1)).alias("n_detail"),
        )
        .where(F.col("n_total") > 0)
    )
    return agg.select(
        "country",
        "year",
        "flow",
        "total_usd",
        "detail_usd",
        (F.col("total_usd") - F.col("detail_usd")).alias("diff_usd"),
        "n_detail",
    )


def duplicate_content_groups(records: DataFrame) -> DataFrame:
    """Trade content delivered under two or more record ids."""
    content = ["country", "year", "comm_code", "commodity", "flow", "trade_usd", "weight_kg", "unit", "quantity", "category"]
    return (
        records.groupBy(*content)
        .agg(F.countDistinct("record_id").alias("n_records"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_records") >= 2)
    )


def _column_profile(records: DataFrame, name: str, kind: str) -> DataFrame:
    """One column's profile from its value counts: a single grouped aggregate
    over that column alone (the scan reads only it)."""
    c = F.col(name)
    counts = records.groupBy(c.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    v = F.col("v")
    empty = F.sum(F.when(v == F.lit(""), F.col("n"))) if kind == "string" else F.lit(0)
    nan = F.sum(F.when(F.isnan(v), F.col("n"))) if kind == "double" else F.lit(0)
    return counts.agg(
        F.lit(name).alias("column_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(empty, F.lit(0)).cast("long").alias("n_empty"),
        F.coalesce(nan, F.lit(0)).cast("long").alias("n_nan"),
        F.count(v).alias("n_distinct"),
    )


def column_quality_profile(records: DataFrame) -> DataFrame:
    """Nulls, empty strings, NaN and distinct values of every column.

    Each column is profiled from its own value counts (grouping by the value
    normalizes NaN into one group), so the thirteen branches each scan one
    column and shuffle only its distinct values; they run as one job.
    """
    parts = [_column_profile(records, f.name, f.dataType.typeName()) for f in RECORD_SCHEMA.fields]
    return reduce(DataFrame.unionByName, parts)


def late_loaded_rows(records: DataFrame) -> DataFrame:
    """Rows per trade year and how many were loaded on or after January 1 of year + 2."""
    due = F.make_timestamp_ntz(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return (
        records.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("loaded_at") >= due, 1)).alias("n_late"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select("year", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"), "last_loaded_at")
    )


def unit_mismatch_summary(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose unit differs from the usual unit of their code, counted per code and unit."""
    usual = codes.where(F.col("unit").isNotNull()).select("comm_code", F.col("unit").alias("expected_unit"))
    matched = records.select("comm_code", "unit").join(usual, "comm_code")
    return (
        matched.where(F.col("unit").isNull() | (F.col("unit") != F.col("expected_unit")))
        .groupBy("comm_code", "expected_unit", "unit")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def category_mismatch_summary(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows whose category is missing or differs from the chapter label the
    classification gives their code, counted per code and category; the
    classification's label is the repair."""
    labels = codes.select("comm_code", F.col("category").alias("expected_category"))
    matched = records.select("comm_code", "category").join(labels, "comm_code")
    return (
        matched.where(~F.col("category").eqNullSafe(F.col("expected_category")))
        .groupBy("comm_code", "expected_category", "category")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def canonical_countries(values: DataFrame, areas: DataFrame) -> DataFrame:
    """The listed country of each distinct value of ``values.country``: country, canonical.

    Names match by their normal form; if several listed names share it, the smallest counts.
    Values without a listed name, or with that of an aggregate area, are left out.  The
    result is small, and checkpointed because normalizing runs in Python.
    """
    listed = _listed_forms(areas).groupBy("form").agg(F.min(F.struct("canonical", "is_aggregate")).alias("area"))
    return (
        values.where(F.col("country").isNotNull())
        .select("country")
        .distinct()
        .withColumn("form", normal_form(F.col("country")))
        .join(listed.where(~F.col("area.is_aggregate")), "form")
        .select("country", "area.canonical")
        .checkpoint(eager=True)
    )


def canonical_flow() -> Column:
    """The flow in its standard spelling; null when it is none of the four."""
    key = F.lower(F.trim(F.col("flow")))
    return F.coalesce(*[F.when(key == F.lit(f.lower()), F.lit(f)) for f in FLOWS])


def detail_rows(records: DataFrame) -> DataFrame:
    """Records of a single commodity and a known flow, unchanged."""
    return records.where(~F.col("comm_code").eqNullSafe(F.lit(TOTAL_CODE)) & canonical_flow().isNotNull())


def with_canonical_names(details: DataFrame, names: DataFrame) -> DataFrame:
    """``details`` of listed countries, with country and flow in their standard spelling and
    NaN turned into null; ``names`` comes from ``canonical_countries``."""
    replaced = {"country": F.col("canonical"), "flow": canonical_flow()}
    doubles = {f.name: no_nan(F.col(f.name)) for f in details.schema.fields if f.dataType.typeName() == "double"}
    new = replaced | doubles
    return details.join(names, "country").select(*[new.get(c, F.col(c)).alias(c) for c in details.columns])


def clean_trade_table(records: DataFrame, areas: DataFrame) -> DataFrame:
    """Detail records with canonical countries and flows, without totals or aggregate areas."""
    details = detail_rows(records)
    return with_canonical_names(dedupe_records(details), canonical_countries(details, areas)).select(*RECORD_COLUMNS)


def out_of_order_files(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Delivered files that arrived after some file with a later name.

    For each file the earliest arrival among files with larger names is a
    suffix minimum over files sorted by name.  Files are range-partitioned by
    name; the minimum inside a slice comes from a window over that slice only,
    and the minimum over the slices after it from a table of one row per
    slice, so no task ever sees more than its own slice of the file list.
    """
    spark = lines.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_lines")
    )
    sliced = (
        files.repartitionByRange(partitions, "file_name")
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    later_in_slice = F.min("arrived_at").over(
        Window.partitionBy("_slice").orderBy(F.col("file_name").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_min = sliced.groupBy("_slice").agg(F.min("arrived_at").alias("_slice_min"))
    later_slices = slice_min.select(
        "_slice",
        F.min("_slice_min")
        .over(Window.orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_after"),
    )
    later = (
        sliced.withColumn("_in_slice", later_in_slice)
        .join(later_slices, "_slice")
        .withColumn(
            "earliest_later_arrival",
            F.least(F.col("_in_slice"), F.col("_after")),
        )
    )
    late = later.where(F.col("arrived_at") > F.col("earliest_later_arrival"))
    hours = (F.unix_micros(F.col("arrived_at").cast("timestamp")) - F.unix_micros(
        F.col("earliest_later_arrival").cast("timestamp")
    )) / F.lit(3_600_000_000.0)
    return late.select("file_name", "arrived_at", "earliest_later_arrival", hours.alias("hours_late"), "n_lines")
